"""The whole pipeline over a few made-up documents with odd rows."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run


def _prose(seed: int, words: int = 90) -> str:
    draw = random.Random(seed)
    syllables = ["ra", "mo", "tel", "in", "su", "kan", "de", "lor", "vi", "ches"]
    said = ["".join(draw.choices(syllables, k=draw.choice([1, 2, 3]))) for _ in range(words)]
    return "\n".join(" ".join(said[n : n + 15]).capitalize() + "." for n in range(0, words, 15))


def test_stages_keep_clean_documents(spark, tmp_path):
    """Nulls, empty texts, a repeated row, a copy, junk, a benchmark passage, and columns that the operators use themselves."""
    clean = {n: _prose(n) for n in range(1, 40)}
    passage = " ".join(_prose(77, 30).split()).rstrip(".")
    rows = [*clean.items(), (1, clean[1]), (50, clean[2]), (51, None), (52, ""), (None, _prose(60))]
    rows += [(n, " ".join(w + "$$$" for w in _prose(n).split())) for n in range(80, 92)]
    rows.append((54, f"{_prose(62)}\n{passage}\n{_prose(63)}"))
    kinds = "doc_id bigint, text string, n_chars int, block string, fingerprint int, probability string, doc string"
    data = [(i, t, len(t or ""), "b", 1, None, "d") for i, t in rows]
    spark.createDataFrame(data, kinds).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", passage), (None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert all(stage(spark, docs, str(tmp_path)).columns == docs.columns for _, stage in STAGES[:-1])
    found = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    assert {i: found[i].text for i in clean} == clean
    # The copy has lost all its lines to the first document.
    assert found.keys() == {*clean, None, 50, 54} and found[50].text == ""
    assert found[54].text.split() == (_prose(62) + " " + _prose(63)).split()
    assert all(r.n_tokens == len(r.ids) and (r.n_tokens > 0) == (r.text != "") for r in found.values())


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert run(spark, str(tmp_path)).count() == 0
