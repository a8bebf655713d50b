"""The whole pipeline on the smallest tables, with planted documents and after a stop."""

import os
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline

REPO = os.path.dirname(corpus_pipeline.__file__)


def test_a_stopped_run_goes_on_and_each_stage_removes_its_planted_document(spark, data_root, tmp_path, monkeypatch):
    docs = pq.read_table(os.path.join(data_root, "sf0.001", "documents.parquet"))
    trusted = {r["doc_id"] for r in pq.read_table(os.path.join(data_root, "sf0.001", "labels.parquet")).to_pylist() if r["quality"] == 1}
    good = max((r for r in docs.to_pylist() if r["doc_id"] in trusted and r["n_chars"] < 3000), key=lambda r: r["n_chars"])
    leak = max(pq.read_table(os.path.join(data_root, "sf0.001", "benchmark.parquet")).to_pylist(), key=lambda r: len(r["text"]))
    # All credentials here are made up for the test.
    key = "AKIA" + "Q7" * 8
    planted = {-1: "buy " * 300, -2: good["text"], -3: good["text"], -4: f"{good['text'][:900]} {leak['text']}", -5: f"{good['text'][900:]}\nkey {key}"}
    added = pa.Table.from_pylist([{**good, "doc_id": i, "text": t, "n_chars": len(t)} for i, t in planted.items()], docs.schema)
    folder = tmp_path / "tables"
    folder.mkdir()
    pq.write_table(pa.concat_tables([docs, added]), folder / "documents.parquet")
    for name in ("labels", "benchmark"):
        pq.write_table(pq.read_table(os.path.join(data_root, "sf0.001", f"{name}.parquet")), folder / f"{name}.parquet")

    stages, seen = list(corpus_pipeline.STAGES), []

    def watched(number, stage):
        def run(spark, docs, tables_dir):
            seen.append((number, {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}))
            if number == 2 and len(seen) == 3:
                raise RuntimeError("stopped for the test")
            return stage(spark, docs, tables_dir)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(i, stage)) for i, (name, stage) in enumerate(stages)])
    with pytest.raises(RuntimeError, match="stopped for the test"):
        corpus_pipeline.run(spark, str(folder))
    result = corpus_pipeline.run(spark, str(folder)).collect()
    assert [n for n, _ in seen] == [0, 1, 2, 2, 3, 4]
    inputs = dict(seen)
    assert planted.keys() <= inputs[0].keys() and -1 not in inputs[1] and {-2, -3, -4, -5} <= inputs[1].keys()
    assert -3 in inputs[2] and -2 not in inputs[2] and good["doc_id"] not in inputs[2]
    assert -4 in inputs[2] and -4 not in inputs[3]
    assert key in inputs[3][-5] and inputs[4][-5] == inputs[3][-5].replace(key, "[secret]")
    assert [r.position for r in result] == sorted(r.position for r in result)
    assert corpus_pipeline.run(spark, str(folder)).count() == len(result) and len(seen) == 6


def test_models_run_on_workers_without_the_package(data_root, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {REPO!r})
from pyspark.sql import SparkSession
from tallyframe.llm import importance_resampling, quality_rules, spelling
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
folder = {os.path.join(data_root, "sf0.001")!r}
print(quality_rules.document_quality(spark, folder).count(), importance_resampling.document_sample(spark, folder).count(), "done")
"""
    ran = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env={k: v for k, v in os.environ.items() if k != "PYTHONPATH"}, capture_output=True, text=True, timeout=600)
    assert ran.stdout.split()[-1:] == ["done"], ran.stderr[-2000:]
