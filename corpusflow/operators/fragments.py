"""Text-fragment dumps: ``id<TAB>idx<TAB>text`` lines between walk and assembly.

Three dialects exist.  ``survey`` lines were stripped and must split into
exactly three fields; ``console`` lines lose only a final line feed and split
at the first two tabs; ``merged`` lines (already ordered) are ``id<TAB>text``
or carry an integer middle field that is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.text import punctuate, strip_ws

DIALECT_PREFIXES = {"survey_map/": "survey", "console_map/": "console", "survey_reduce/": "merged"}
_INT = r"^[+-]?[0-9]+$"


def dialect_of(file_col: Column) -> Column:
    """Dialect of a dump file from its folder prefix; NULL for unknown folders."""
    out = None
    for prefix, dialect in DIALECT_PREFIXES.items():
        cond = file_col.startswith(prefix)
        out = F.when(cond, dialect) if out is None else out.when(cond, dialect)
    return out


def _index(field: Column) -> tuple[Column, Column]:
    """(whether the field is an integer of any length, its value or NULL beyond int)."""
    stripped = strip_ws(field)
    is_index = F.coalesce(stripped.rlike(_INT), F.lit(False))
    return is_index, F.when(is_index, stripped.try_cast("int"))


def _drop_final_lf(value: Column) -> Column:
    return F.regexp_replace(value, "\n$", "")


def parse_fragment_lines(lines: DataFrame) -> DataFrame:
    """``file, line_no, dialect, valid, id, idx, text``: every line checked
    under its file's dialect; the parsed fields are NULL when not valid, and
    ``idx`` also when the line's index is beyond the int range."""
    dialect = dialect_of(F.col("file"))
    stripped = strip_ws("value")
    survey_fields = F.split(stripped, "\t")
    raw = _drop_final_lf(F.col("value"))
    three = F.split(raw, "\t", 3)
    n3 = F.size(three)

    survey_has_idx, survey_idx = _index(F.get(survey_fields, 1))
    middle_is_idx, console_idx = _index(F.get(three, 1))
    survey_ok = (F.size(survey_fields) == 3) & survey_has_idx
    console_ok = (n3 == 3) & middle_is_idx
    merged_ok = (raw != "") & (n3 >= 2)
    merged_idx = F.when(n3 == 3, console_idx)
    merged_text = (F.when(n3 == 2, F.get(three, 1))
                   .when(middle_is_idx, F.get(three, 2))
                   .otherwise(F.concat(F.get(three, 1), F.lit("\t"), F.get(three, 2))))

    parsed = lines.select("file", "line_no", dialect.alias("dialect"), stripped.alias("_s"),
                          survey_fields.alias("_sf"), three.alias("_t"), survey_ok.alias("_sok"),
                          console_ok.alias("_cok"), merged_ok.alias("_mok"), survey_idx.alias("_si"),
                          console_idx.alias("_ci"), merged_idx.alias("_mi"), merged_text.alias("_mt"))
    d = F.col("dialect")
    valid = (F.when(d == "survey", F.col("_sok")).when(d == "console", F.col("_cok"))
             .when(d == "merged", F.col("_mok")).otherwise(F.lit(False)))
    pick = lambda s, c, m: F.when(valid, F.when(d == "survey", s).when(d == "console", c).otherwise(m))
    return parsed.select(
        "file", "line_no", "dialect", valid.alias("valid"),
        pick(F.get("_sf", 0), F.get("_t", 0), F.get("_t", 0)).alias("id"),
        pick(F.col("_si"), F.col("_ci"), F.col("_mi")).alias("idx"),
        pick(F.get("_sf", 2), F.get("_t", 2), F.col("_mt")).alias("text"),
    )


def reduce_fragment_dumps(lines: DataFrame) -> DataFrame:
    """Valid mapper fragments ``dialect, id, idx, text`` ordered by id (byte order) then idx.

    The global sort range-partitions on (id, idx), so an id holding a large
    share of the lines is split across tasks instead of landing on one."""
    parsed = parse_fragment_lines(lines.filter(
        F.col("file").startswith("survey_map/") | F.col("file").startswith("console_map/")))
    return order_fragments(parsed.filter("valid").select("dialect", "id", "idx", "text"))


def order_fragments(fragments: DataFrame) -> DataFrame:
    """Fragments ordered by id (byte order) then index as a number, duplicates
    kept.  Range partitioning on both keys spreads a hot id over tasks."""
    return fragments.orderBy("id", "idx")


def merged_fragments(lines: DataFrame) -> DataFrame:
    """Valid merged lines ``file, line_no, id, text``."""
    parsed = parse_fragment_lines(lines.filter(F.col("file").startswith("survey_reduce/")))
    return parsed.filter("valid").select("file", "line_no", "id", "text")


def assemble_fragment_texts(lines: DataFrame) -> DataFrame:
    """``id, content``: merged fragments in (file, line_no) order, punctuated and
    joined by one space, line feeds turned to spaces.

    Two-level assembly: the lines of each (id, file) pair are joined first,
    spread over tasks by both keys; a hot id then reaches its own task as one
    piece per file instead of one row per line."""
    frags = merged_fragments(lines).withColumn("text", punctuate("text"))
    per_file = (frags.groupBy("id", "file")
                .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "text"))),
                                              lambda s: s["text"]), " ").alias("piece")))
    return (per_file.groupBy("id")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("file", "piece"))),
                                          lambda s: s["piece"]), " ").alias("content"))
            .select("id", F.replace("content", F.lit("\n"), F.lit(" ")).alias("content")))


def punctuate_fragments(lines: DataFrame) -> DataFrame:
    """``file, line_no, fragment, result`` for lines with at least two tabs."""
    parts = F.split("value", "\t", 3)
    return (lines.filter(F.size(parts) == 3)
            .select("file", "line_no", F.get(parts, 2).alias("fragment"))
            .withColumn("result", punctuate("fragment")))
