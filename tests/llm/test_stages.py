"""Test that a resumed pipeline reruns only incomplete stages or those whose input has changed."""

import pytest
from pyspark.sql.functions import col

from claimroles.llm.stages import run_or_resume_stages
from tests.helpers import Stopped, bag, stop


@pytest.fixture
def folder(spark, documents, tmp_path) -> str:
    documents(["a", "b", "c"]).write.parquet(f"{tmp_path}/corpus/documents.parquet")
    spark.range(1).toDF("doc_id").write.parquet(f"{tmp_path}/corpus/labels.parquet")
    return f"{tmp_path}/corpus"


def make_drop_stage(text, calls):
    def stage(_spark, docs, _folder):
        calls.append(text)
        return docs.where(col("text") != text)

    return f"without_{text}", stage


def test_interrupted_pipeline_resumes_from_incomplete_stage(spark, folder, tmp_path):
    calls, work_dir = [], f"{tmp_path}/work"
    stages = [make_drop_stage("a", calls), make_drop_stage("b", calls)]
    with pytest.raises(Stopped):
        run_or_resume_stages(spark, [stages[0], ("without_b", stop)], folder, work_dir)

    assert bag(run_or_resume_stages(spark, stages, folder, work_dir)) == {(2, "c"): 1}
    assert bag(run_or_resume_stages(spark, stages, folder, work_dir)) == {(2, "c"): 1}
    assert calls == ["a", "b"]


def test_new_input_file_invalidates_all_stages(spark, documents, folder, tmp_path):
    calls, work_dir = [], f"{tmp_path}/work"
    stages = [make_drop_stage("a", calls), make_drop_stage("b", calls)]
    run_or_resume_stages(spark, stages, folder, work_dir)

    documents([(7, "d")]).write.parquet(f"{folder}/documents.parquet", mode="append")

    assert bag(run_or_resume_stages(spark, stages, folder, work_dir)) == {
        (2, "c"): 1,
        (7, "d"): 1,
    }
    assert calls == ["a", "b", "a", "b"]
