"""Downloaded files to text, with one audit row per file.

Decoding the bytes of one file (a zip of XML parts, CSV or XML) runs in an
Arrow-batched UDF that returns ordered parts and cell rows.  Routing by
extension, the size cap, markers, ``' | '`` joins, blank lines between parts,
normalization, the length gate and the audit are Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.functions import office
from corpusflow.functions.text import MAX_CHARS, MIN_CHARS, normalize_text, strip_ws
from corpusflow.sources.files import MAX_INPUT_BYTES

DECODED_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("parts", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    ]))),
])

DECODED_KINDS = tuple(office.DECODERS)
HEADED_KINDS = tuple(k for k, (_, head) in office.DECODERS.items() if head)
# Kinds whose unparsable bytes are an extraction error rather than no text.
STRICT_KINDS = ("docx", "pptx", "xlsx", "xlsm", "xml")
UNSUPPORTED_KINDS = ("zip", "qgz", "gsheet", "gslides")
NO_DECODER_KINDS = ("pdf", "xls", "jpg", "jpeg", "png")
XML_MIN_CHARS = 100
OCR_MIN_CHARS = 80
IMAGE_KINDS = ("jpg", "jpeg", "png")


def _as_parts(decoded):
    """Decoder output as parts: a plain string is one part of one line."""
    if decoded is None:
        return []
    if isinstance(decoded, str):
        return [(None, [[decoded]])]
    return decoded


def make_decoder(decoders: dict):
    """Arrow UDF ``(content, ext) -> decoded`` routing each file to
    ``decoders[ext]``; kinds without a decoder give NULL."""

    @F.pandas_udf(DECODED_TYPE)
    def decode(content: pd.Series, ext: pd.Series) -> pd.DataFrame:
        ok, errors, parts = [], [], []
        for data, kind in zip(content, ext):
            fn = decoders.get(kind)
            if fn is None or data is None:
                ok.append(None)
                errors.append(None)
                parts.append(None)
                continue
            try:
                decoded = _as_parts(fn(bytes(data)))
            except Exception as exc:  # any decode failure is reported per file
                ok.append(False)
                errors.append(f"{type(exc).__name__}: {exc}")
                parts.append(None)
                continue
            ok.append(True)
            errors.append(None)
            parts.append([{"label": label, "rows": rows} for label, rows in decoded])
        return pd.DataFrame({"ok": ok, "error": errors, "parts": parts})

    return decode


decode_file = make_decoder({kind: fn for kind, (fn, _) in office.DECODERS.items()})


def layout_sql(decoded: str, ext: str, headed_kinds=HEADED_KINDS) -> str:
    """Raw text of decoded parts: label line, rows with cells joined by ' | '
    (the first row of headed kinds marked '[HEAD] '), parts separated by a
    blank line."""
    headed = ", ".join(f"'{k}'" for k in headed_kinds)
    row = (f"concat(CASE WHEN {ext} IN ({headed}) AND i = 0 THEN '[HEAD] ' ELSE '' END, "
           "array_join(r, ' | '))")
    part = (f"array_join(concat(CASE WHEN p.label IS NULL THEN array() ELSE array(p.label) END, "
            f"transform(p.rows, (r, i) -> {row})), '\\n')")
    return f"array_join(transform({decoded}.parts, p -> {part}), '\\n\\n')"


@dataclass(frozen=True)
class Decoders:
    """Which kinds are decoded, how, and which of them have header rows.

    Extra decoders map a lower-case extension to ``fn(bytes)`` returning the
    raw text or a list of parts ``(label, rows)``; ``headed`` lists extra kinds
    laid out like spreadsheets.  This is how PDF, legacy XLS or image (OCR)
    decoders are plugged in."""

    extra: tuple = ()
    headed: tuple = ()

    @property
    def kinds(self) -> tuple:
        return DECODED_KINDS + tuple(k for k, _ in self.extra)

    @property
    def headed_kinds(self) -> tuple:
        return HEADED_KINDS + tuple(self.headed)

    def udf(self):
        if not self.extra:
            return decode_file
        table = {kind: fn for kind, (fn, _) in office.DECODERS.items()}
        table.update(dict(self.extra))
        return make_decoder(table)


def decoders(extra: dict | None = None, headed=()) -> Decoders:
    """Built-in decoders plus ``extra`` (extension -> function of bytes); ``headed`` kinds get header rows."""
    return Decoders(tuple(sorted((extra or {}).items())), tuple(headed))


BUILT_IN = Decoders()


def decode_files(files: DataFrame, using: Decoders = BUILT_IN) -> DataFrame:
    """Add ``decoded`` and the raw text layout ``raw`` (stripped) to files with
    ``content`` and ``ext``; raw is NULL for kinds without a decoder or when
    decoding failed."""
    # A UDF runs for every row even inside ``when``: other kinds send no bytes to it.
    known = F.col("ext").isin(*using.kinds)
    routed = F.when(known, using.udf()(F.when(known, F.col("content")), F.col("ext")))
    with_decoded = files.withColumn("decoded", routed)
    raw = F.when(F.col("decoded.ok"), strip_ws(F.expr(layout_sql("decoded", "ext", using.headed_kinds))))
    return with_decoded.withColumn("raw", raw)


def kind_minimums(min_chars: int = MIN_CHARS) -> dict:
    """Shortest raw text worth keeping per kind: XML markup and OCR output are
    held to half the threshold, with floors of 100 and 80 characters."""
    return {"xml": max(XML_MIN_CHARS, min_chars // 2),
            **{k: max(OCR_MIN_CHARS, min_chars // 2) for k in IMAGE_KINDS}}


def gated_text(raw: Column, ext: Column, min_chars: int = MIN_CHARS, max_chars: int = MAX_CHARS,
               keep_word_breaks: bool = False) -> Column:
    """Normalized text cut to ``max_chars`` and stripped; '' when the raw text is
    missing or under the kind's minimum."""
    minimum = F.lit(min_chars)
    for kind, value in kind_minimums(min_chars).items():
        minimum = F.when(ext == kind, F.lit(value)).otherwise(minimum)
    usable = raw.isNotNull() & (F.length(raw) >= minimum)
    text = strip_ws(F.substring(normalize_text(raw, keep_word_breaks), 1, max_chars))
    return F.when(usable, text).otherwise(F.lit(""))


def audit_columns(length: Column, ext: Column, decoded_ok: Column, text: Column,
                  error: Column, min_chars: int = MIN_CHARS, max_bytes: int = MAX_INPUT_BYTES,
                  using: Decoders = BUILT_IN):
    """(status, reason) of one file, rules applied in order."""
    supplied = tuple(k for k, _ in using.extra)
    missing = tuple(k for k in NO_DECODER_KINDS if k not in supplied)
    strict = STRICT_KINDS + supplied
    status = (F.when(length > max_bytes, "skip")
              .when(ext.isin(*UNSUPPORTED_KINDS), "skip")
              .when(ext.isin(*missing), "skip")
              .when(ext.isin(*strict) & (decoded_ok == F.lit(False)), "error")
              .when(F.length(text) >= max(1, min_chars), "ok")
              .otherwise("empty"))
    reason = (F.when(length > max_bytes, "too_large")
              .when(ext.isin(*UNSUPPORTED_KINDS), F.concat(F.lit("unsupported_ext_"), ext))
              .when(ext.isin(*missing), "decoder_unavailable")
              .when(ext.isin(*strict) & (decoded_ok == F.lit(False)), F.coalesce(error, F.lit("decode_error")))
              .when(F.length(text) >= max(1, min_chars), "")
              .otherwise("no_text_or_below_min_chars"))
    return status, reason


def extract_texts(files: DataFrame, min_chars: int = MIN_CHARS, max_chars: int = MAX_CHARS,
                  keep_word_breaks: bool = False, max_bytes: int = MAX_INPUT_BYTES,
                  using: Decoders = BUILT_IN) -> DataFrame:
    """Every file with ``ext``, ``raw``, ``text``, ``status`` and ``reason``.

    Oversize files are never decoded: the cap is applied before the UDF.
    ``using`` adds caller-supplied decoders (see ``decoders``)."""
    small = F.col("length") <= F.lit(max_bytes)
    decoded = decode_files(files.withColumn("content", F.when(small, F.col("content"))), using)
    text = gated_text(F.col("raw"), F.col("ext"), min_chars, max_chars, keep_word_breaks)
    with_text = decoded.withColumn("text", F.when(small, text))
    status, reason = audit_columns(F.col("length"), F.col("ext"), F.col("decoded.ok"),
                                   F.coalesce(F.col("text"), F.lit("")), F.col("decoded.error"),
                                   min_chars, max_bytes, using)
    return with_text.withColumn("status", status).withColumn("reason", reason)


def extract_kind(files: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """``path, id, text``: raw layout of files of the given kinds (NULL when unparsable)."""
    chosen = files.filter(F.col("ext").isin(*kinds))
    return decode_files(chosen).select("path", "id", "raw").withColumnRenamed("raw", "text")


def audit_summary(audit: DataFrame) -> DataFrame:
    """``ext, status, files, bytes`` per outcome."""
    return (audit.groupBy("ext", "status")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes")))
