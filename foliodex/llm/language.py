"""Language identification by compression.

Each language has a zstandard dictionary of raw text.  A text is compressed
with every dictionary, and the language whose dictionary leaves the fewest
bytes is the prediction.  A text is rejected when the runner-up is nearly as
good.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable

import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliodex.llm.common import map_texts, read_documents, text_bucket

# Bounds of the labelled sample behind a dictionary: about so many documents of
# a language, so many characters of each, and so many bytes in all.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARS = 300
DICTIONARY_BYTES = 64_000

# Texts are compressed in pieces, so that a long one cannot become its own dictionary.
PIECE_BYTES = 8_000
# Sample text put before each piece; without it short pieces stay uncompressed and all languages tie.
LEAD_BYTES = 400
# A prediction is rejected when the second best size exceeds the best by less than this share.
MIN_MARGIN = 0.002

UNKNOWN = "und"
_NOT_LETTERS = bytes(c for c in range(128) if not (chr(c).isalpha() or chr(c).isspace()))


def _letters(text: str) -> bytes:
    return text.lower().encode().translate(None, _NOT_LETTERS)


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, from a bounded sample of ``(doc_id, text, lang)``.

    The sample depends only on the documents' keys.  An excerpt starts at a
    place that the key decides, and lines found under several languages are
    left out, since boilerplate says nothing about a text's language.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_DOCUMENTS / n))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    start = F.pmod(draw, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    sample = (
        labelled.where(draw < share[F.col("lang")] * 1_000_003)
        .select("lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("excerpt"))
        .collect()
    )
    lines: dict[str, Counter] = defaultdict(Counter)
    for row in sample:
        lines[row["lang"]].update(row["excerpt"].split("\n"))
    spread = Counter(line for own in lines.values() for line in own)
    return {
        lang: _letters("\n".join(sorted(line for line in own if spread[line] == 1)))[:DICTIONARY_BYTES]
        for lang, own in lines.items()
    }


def classifier(dictionaries: dict[str, bytes]) -> Callable[[str], tuple[str, float, float]]:
    """A function from a text to its language, a score from 0 to 1, and the margin to the second best."""
    has_letter = regex.compile(r"\p{L}").search
    settings = zstandard.ZstdCompressionParameters(
        window_log=17,
        chain_log=16,
        hash_log=15,
        search_log=3,
        min_match=4,
        strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    coders = []
    for lang, content in sorted(dictionaries.items()):
        if len(content) < 8:  # the library takes no shorter dictionary
            continue
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        compress = zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary).compress
        lead = content[:LEAD_BYTES]
        coders.append((lang, compress, lead, len(compress(lead))))

    def classify(text: str) -> tuple[str, float, float]:
        if not coders or not has_letter(text):
            return UNKNOWN, 0.0, 0.0
        data = _letters(text)
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = [(sum(len(compress(lead + p)) - alone for p in pieces), lang) for lang, compress, lead, alone in coders]
        best, lang = min(sizes)
        score = 1 / sum(2.0 ** -min(size - best, 1000) for size, _ in sizes)
        second = min((size for size, other in sizes if other != lang), default=2 * best + 1)
        return lang, score, (second - best) / max(best, 1)

    return classify


def predict(docs: DataFrame, dictionaries: dict[str, bytes], keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (``doc_id``) with ``lang_pred``, ``score``, ``margin`` and ``rejected``.

    Null texts and texts without a letter get ``und``, score 0 and are rejected.
    """
    names = ("lang_pred", "score", "margin", "rejected")

    def prepare():
        classify = classifier(dictionaries)

        def all_texts(texts: list[str]) -> dict[str, tuple]:
            rows = [(*found, found[2] < MIN_MARGIN) for found in map(classify, texts)]
            return dict(zip(names, zip(*rows, strict=True), strict=True))

        return all_texts

    return map_texts(docs, keep or ["doc_id"], prepare, "lang_pred string, score double, margin double, rejected boolean")


def held_out(column: str = "doc_id"):
    """Whether a document is kept out of the training sample."""
    return text_bucket(column, 4) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, folder)
    found = predict(docs, learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "margin", "rejected")
