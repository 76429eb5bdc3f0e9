"""Column expressions for splitting text into pieces and pieces into terms.

Two tokenizer profiles exist, and they give different answers on the same text:

* ``ascii``: split at runs of space, tab, LF, CR and FF; lowercase; keep only
  ``a``-``z``.  Accented letters vanish (``Été`` gives ``t``).
* ``letters``: drop trailing spaces, split at every single space (empty pieces
  kept); lowercase by full Unicode rules; keep only Unicode letters at or
  below U+FFFF.  Line breaks do not split, so words around one fuse.

A third combination, ``mixed``, splits like ``ascii`` and keeps letters like
``letters``, avoiding both fused words and lost accents.  In every profile a
piece with nothing left is the empty term ``''``, which is indexed.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate pieces of indexed text: space, tab, LF, CR, FF.
TEXT_PIECE = r"[^ \t\n\r\f]+"
# Characters that separate words of a typed query: the above plus vertical tab.
QUERY_PIECE = r"[^ \t\n\x0B\f\r]+"
# Everything that is not a-z (applied after lowercasing).
NOT_ASCII_LETTER = r"[^a-z]"
# Everything that is not a Unicode letter, and every character above U+FFFF.
NOT_BMP_LETTER = r"[^\p{L}]|[\x{10000}-\x{10FFFF}]"

PROFILES = ("ascii", "letters", "mixed")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_pieces(text: Column | str) -> Column:
    """Array of maximal runs of characters other than space, tab, LF, CR and FF."""
    return F.regexp_extract_all(_col(text), F.lit(TEXT_PIECE), 0)


def space_pieces(text: Column | str) -> Column:
    """Array of pieces between single spaces, after dropping trailing spaces.

    Leading and double spaces give empty pieces; a text of spaces only gives
    no piece; the empty text gives the single piece ``''``; null gives null.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def query_pieces(query: Column | str) -> Column:
    """Array of the words of a typed query: runs of non-white-space, empties dropped."""
    return F.regexp_extract_all(_col(query), F.lit(QUERY_PIECE), 0)


def ascii_term(piece: Column | str) -> Column:
    """Lowercase and keep only ``a``-``z``."""
    return F.regexp_replace(F.lower(_col(piece)), NOT_ASCII_LETTER, "")


def letters_term(piece: Column | str) -> Column:
    """Lowercase (Unicode, final sigma included) and keep only letters up to U+FFFF."""
    return F.regexp_replace(F.lower(_col(piece)), NOT_BMP_LETTER, "")


def pieces_for(profile: str, text: Column | str) -> Column:
    if profile in ("ascii", "mixed"):
        return whitespace_pieces(text)
    if profile == "letters":
        return space_pieces(text)
    raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")


def term_for(profile: str, piece: Column | str) -> Column:
    if profile == "ascii":
        return ascii_term(piece)
    if profile in ("letters", "mixed"):
        return letters_term(piece)
    raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")


def base_name(path: Column | str) -> Column:
    """The part of a path after its last ``/``; a path without ``/`` is its own name."""
    return F.substring_index(_col(path), "/", -1)


def decoded_file_name(name: Column | str) -> Column:
    """Undo the percent-encoding Spark applies to file names in ``_metadata``.

    ``+`` is left alone by the encoder, so it must not turn into a space here.
    """
    return F.url_decode(F.replace(_col(name), F.lit("+"), F.lit("%2B")))


def unwritable_doc_id(doc_id: Column | str) -> Column:
    """True for names the stored text format cannot hold: any space, tab, CR or LF."""
    return _col(doc_id).rlike(r"[ \t\r\n]")


def word_list(words: str | Iterable[str]) -> list[str]:
    """A list of words, also from one string that holds them separated by white space."""
    return words.split() if isinstance(words, str) else list(words)
