"""File extraction layouts, limits and audit on files built by the test."""

import datetime
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F
from corpusflow.operators import extract
from corpusflow.sources.files import with_file_keys
from tests import office_files

SCHEMA = "path string, modificationTime timestamp, length long, content binary"
WHEN = datetime.datetime(2024, 1, 1)


def files_df(spark, items):
    rows = [(f"file:/d/{name}", WHEN, len(data), bytearray(data)) for name, data in items]
    return with_file_keys(spark.createDataFrame(rows, SCHEMA))


def raw_by_id(spark, items, kinds):
    return {r.id: r.text for r in extract.extract_kind(files_df(spark, items), kinds).collect()}


def test_docx_paragraphs_without_tables(spark):
    data = office_files.docx(["Premier", "Second  "], table_text="cellule")
    assert raw_by_id(spark, [("a.docx", data)], ("docx",)) == {"a": "Premier\nSecond"}


def test_pptx_markers_and_slide_limit(spark):
    slides = [[f"titre {i}", "l1\nl2"] for i in range(1, 62)]
    slides[1] = []  # a slide without text shapes keeps its number
    text = raw_by_id(spark, [("d.pptx", office_files.pptx(slides))], ("pptx",))["d"]
    assert text.startswith("[SLIDE 1]\ntitre 1\nl1\nl2\n\n[SLIDE 3]\ntitre 3")
    assert "[SLIDE 2]" not in text
    assert text.split("\n\n")[-1].startswith("[SLIDE 60]")
    assert "[SLIDE 61]" not in text


def test_xlsx_header_rows_and_numbers(spark):
    rows = [["a", "b", "c"]] + [[i, 2.5, None] for i in range(1, 302)]
    data = office_files.xlsx([("Feuille", rows), ("Vide", [])])
    text = raw_by_id(spark, [("w.xlsx", data)], ("xlsx",))["w"]
    lines = text.split("\n")
    assert lines[0] == "[SHEET] Feuille"
    assert lines[1] == "[HEAD] a | b | c"
    assert lines[2] == "1 | 2.5 | "
    assert lines[301] == "300 | 2.5 | "
    assert lines[302] == ""
    assert lines[303] == "[SHEET] Vide"


def test_csv_preview(spark):
    body = "h1,h2\r\n" + "".join(f"{i},x\n" for i in range(301)) + '"multi\nline",z\n'
    data = body.encode() + b"\xff"
    text = raw_by_id(spark, [("c.csv", data)], ("csv",))["c"]
    lines = text.split("\n")
    assert lines[0] == "[HEAD] h1 | h2"
    assert len(lines) == 301
    assert lines[-1] == "299 | x"
    quoted = raw_by_id(spark, [("q.csv", b'a,b\n"x\ny",2\n,,\n')], ("csv",))["q"]
    assert quoted == "[HEAD] a | b\nxy | 2\n |  |"  # the whole text is stripped at its ends
    assert raw_by_id(spark, [("e.csv", b"")], ("csv",)) == {"e": ""}


def test_xml_leading_text(spark):
    data = b'<a>h<b>i</b>tail<c k="v">j</c></a>'
    assert raw_by_id(spark, [("x.xml", data)], ("xml",)) == {"x": "h\ni\nj"}
    assert raw_by_id(spark, [("y.xml", b"<a><b></a>")], ("xml",)) == {"y": None}


def test_audit_rules(spark):
    # Broken archives and empty files below are made up for the test.
    long_text = " ".join(["mot"] * 100)
    items = [
        ("ok.docx", office_files.docx([long_text])),
        ("short.docx", office_files.docx(["court"])),
        ("bad.docx", b"PK\x03\x04broken"),
        ("empty.xlsx", b""),
        ("a.zip", b"PK"),
        ("b.pdf", b"%PDF"),
        ("c.txt", long_text.encode()),
        ("d.PNG", b"\x89PNG"),
        ("e.xml", ("<r>" + "x" * 120 + "</r>").encode()),
    ]
    audit = extract.extract_texts(files_df(spark, items))
    got = {r.id: (r.status, r.reason) for r in audit.collect()}
    assert got["ok"] == ("ok", "")
    assert got["short"] == ("empty", "no_text_or_below_min_chars")
    assert got["bad"][0] == "error"
    assert got["empty"][0] == "error"
    assert got["a"] == ("skip", "unsupported_ext_zip")
    assert got["b"] == ("skip", "decoder_unavailable")
    assert got["c"] == ("empty", "no_text_or_below_min_chars")
    assert got["d"] == ("skip", "decoder_unavailable")
    assert got["e"] == ("empty", "no_text_or_below_min_chars")


def test_size_cap_is_inclusive(spark):
    rows = [("file:/d/a.csv", WHEN, 26_214_400, bytearray(b"x")), ("file:/d/b.csv", WHEN, 26_214_401, bytearray(b"x"))]
    df = with_file_keys(spark.createDataFrame(rows, SCHEMA))
    got = {r.id: (r.status, r.reason) for r in extract.extract_texts(df).collect()}
    assert got["b"] == ("skip", "too_large")
    assert got["a"][0] == "empty"


def test_text_is_normalized_and_cut(spark):
    paragraph = ("é" * 150 + "\t")
    data = office_files.docx([paragraph, paragraph])
    df = files_df(spark, [("n.docx", data)])
    row = extract.extract_texts(df, max_chars=250).select("text").first()
    assert row.text == ("é" * 250)
    row = extract.extract_texts(df, keep_word_breaks=True).select(F.length("text").alias("n")).first()
    assert row.n == 301


def fake_pdf_decoder(data: bytes) -> str:
    """Stands in for a PDF text extractor: the test's 'PDF' files are plain text."""
    if not data.startswith(b"%TXT"):
        raise ValueError("not a test document")
    return data[4:].decode("utf-8")


def test_caller_supplied_decoder(spark):
    long_text = "mot " * 80
    items = [("a.pdf", b"%TXT" + long_text.encode()), ("b.pdf", b"%PDF-1.4 binary"), ("c.png", b"\x89PNG")]
    using = extract.decoders({"pdf": fake_pdf_decoder})
    got = {r.id: (r.status, r.reason, r.text) for r in extract.extract_texts(files_df(spark, items), using=using).collect()}
    assert got["a"] == ("ok", "", long_text.strip())
    assert got["b"][0] == "error"
    assert got["c"][:2] == ("skip", "decoder_unavailable")
