"""Fill-in-middle texts against a rule written out for one text at a time."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from archivescan.llm.fill_in_middle import fill_in_middle, middle_filled_documents, original_text

SCHEMA = "doc_id long, text string, output string, n_units int"
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
# Invented texts: nulls, only white space, markers, other scripts, control characters, one long text, repeated rows.
TEXTS = [None, "", " ", " \n\t", "one", "a b", "  lead and trail \n", "has <M> inside", "half <P and S>", "é ü\x00 漢字 🙂 z y",
         "long text " * 60_000, "a b", *(f"some words of text {i}, \r\n and  more <" for i in range(60))]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
    units = re.findall(UNIT, text)
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if h4 % 100 < 80 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if h4 % 100 < 80 else "psm", len(prefix), len(middle), output


def test_forms_and_outputs_equal_the_rule(spark):
    rows = [(i // 2 if i % 7 else i, text, "clash", 1) for i, text in enumerate(TEXTS * 3)] + [(None, "no id here", "clash", 1)]
    found = fill_in_middle(spark.createDataFrame(rows, SCHEMA)).withColumn("original", original_text()).collect()
    assert sorted((tuple(r)[:6] for r in found), key=repr) == sorted((expected(i, t) for i, t, *_ in rows), key=repr)
    assert sorted(r.original for r in found) == sorted(t or "" for _, t, *_ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def test_job_gives_checksums_of_whole_texts(spark, odd):
    found = middle_filled_documents(spark, odd)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    wanted = [(*row[:5], sha(row[5]), sha(text)) for row, text in ((expected(*r), r.text) for r in texts)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(wanted, key=repr)
