"""The stages keep the columns of their input, also those named like ones that operators use."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = """text_id of_words n_words kept ratio base_failed kept_key kept_hash text_hash row_id_0 component n_shingles
 n_hit contaminated hit_items window gram own_key body key id_bucket is_trusted credentials spans total n""".split()


def sentence(i):
    return " ".join(f"word{(i * 31 + j * j) % 97} of{j}" for j in range(40))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_leave_other_columns_alone(spark, tmp_path, name, stage):
    rows = [(i, sentence(i), "en", "web", 7) for i in range(20)] + [(20, sentence(3), "en", "web", 7), (21, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs = docs.withColumns({column: F.concat(F.lit(f"{column} "), "doc_id") for column in CLASHING})
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b", sentence(5))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = stage(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    found = {row["doc_id"]: row for row in kept.collect()}
    expected = {"quality rules": {*range(21)}, "near copies": {*range(20), 21}, "benchmark passages": {*range(22)} - {5}}
    assert set(found) == expected.get(name, {*range(22)})
    for i, row in found.items():
        assert all(row[column] == f"{column} {i}" for column in CLASHING)
