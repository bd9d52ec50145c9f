"""Text cleaning as native column expressions (no Python in the plan).

Spark's ``trim`` only removes spaces and ``\\s`` misses no-break spaces, so the
character classes are spelled out.  White space is Python's ``str.isspace``
set, which is what published texts were always stripped with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same set as characters, for Spark's set-based ``btrim`` (no regex).
WHITESPACE_CHARS = "".join(
    chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                     0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
# ``WHITESPACE_CHARS`` as a Spark SQL string literal.
WHITESPACE_SQL = "'" + "".join(f"\\u{ord(c):04X}" for c in WHITESPACE_CHARS) + "'"
# Everything outside U+0020-007E and U+00A0-FFFF: controls, C1 controls and
# characters above the basic plane such as emoji.
NON_PRINTABLE_CLASS = r"[^\x{20}-\x{7E}\x{A0}-\x{FFFF}]"

# Summary lines that never get a final period.
SUMMARY_PREFIXES = ("Legendes :", "Légendes :", "Type de visuels :")
# Endings that already close a sentence.
SENTENCE_ENDINGS = (":", ".", "!", "?", "…")

MIN_CHARS = 200
MAX_CHARS = 200_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def strip_sql(e: str) -> str:
    """``strip_ws`` as SQL text."""
    return f"btrim({e}, {WHITESPACE_SQL})"


def normalize_text(c, keep_word_breaks: bool = False) -> Column:
    """Delete non-printable characters, collapse white space, trim; NULL gives ''.

    With ``keep_word_breaks`` line breaks and tabs become spaces first, so
    ``a\\nb`` reads ``a b`` instead of ``ab``.
    """
    text = F.coalesce(_col(c), F.lit(""))
    if keep_word_breaks:
        text = F.regexp_replace(text, r"[\r\n\t]", " ")
    text = F.regexp_replace(text, NON_PRINTABLE_CLASS, "")
    text = F.regexp_replace(text, f"{WHITESPACE_CLASS}+", " ")
    return strip_ws(text)


def punctuate(c) -> Column:
    """Strip, then add a final period unless blank, a summary line or already ended."""
    s = strip_ws(c)
    keep = (s == "")
    for prefix in SUMMARY_PREFIXES:
        keep = keep | s.startswith(prefix)
    for ending in SENTENCE_ENDINGS:
        keep = keep | s.endswith(ending)
    return F.when(s.isNull(), s).when(keep, s).otherwise(F.concat(s, F.lit(".")))


def punctuate_array_sql(array_expr: str) -> str:
    """SQL applying ``punctuate`` to every element of an array: each element is
    stripped once, then tested."""
    conds = ["s = ''"]
    conds += [f"startswith(s, '{p}')" for p in SUMMARY_PREFIXES]
    conds += [f"endswith(s, '{e}')" for e in SENTENCE_ENDINGS]
    return (f"transform(transform({array_expr}, x -> {strip_sql('x')}), "
            f"s -> CASE WHEN {' OR '.join(conds)} THEN s ELSE concat(s, '.') END)")


def assemble_sql(array_expr: str) -> str:
    """SQL joining an ordered fragment array: punctuate each, join by one space,
    line feeds to spaces.  Empty fragments keep their place."""
    return f"replace(array_join({punctuate_array_sql(array_expr)}, ' '), '\\n', ' ')"


def gate_text(c, min_chars: int = MIN_CHARS, max_chars: int = MAX_CHARS) -> Column:
    """First ``max_chars`` code points, stripped; NULL when under ``min_chars``."""
    s = strip_ws(F.substring(_col(c), 1, max_chars))
    return F.when(F.length(s) >= F.lit(max(1, min_chars)), s)
