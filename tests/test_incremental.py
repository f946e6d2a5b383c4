"""Jobs that follow new landings: later batches, tables saved as folders, restarts."""

import pytest
from pyspark.sql import functions as F

from tabulon.plans.landing import current_respondents, load_responses, load_responses_job, merge_batch, merge_responses, merge_responses_job
from tabulon.streaming.jobs import streaming_response_counts_job


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def landings(spark, data_dir, tmp_path_factory):
    """The survey in two landings by file, and both together as a folder of files."""
    survey = spark.read.parquet(f"{data_dir}/sf0.001/responses.parquet")
    first = F.pmod(F.xxhash64("src_file"), F.lit(2)) == 0
    base = tmp_path_factory.mktemp("landings")
    for name, part in (("one", survey.filter(first)), ("two", survey.filter(~first)), ("all", survey.repartition(3))):
        part.write.parquet(f"{base}/{name}/responses.parquet")
    return base


def test_later_landings_merge(spark, data_dir, landings, tmp_path):
    merge_responses_job(spark, f"{landings}/one", f"{tmp_path}/target")
    both = merge_responses_job(spark, f"{landings}/two", f"{tmp_path}/target")
    whole = merge_responses_job(spark, f"{data_dir}/sf0.001", f"{tmp_path}/whole")
    assert rows(both) == rows(whole)


def test_small_landings_leave_the_large_piece_alone(spark, data_dir, tmp_path):
    kept = load_responses(spark.read.parquet(f"{data_dir}/sf0.001/responses.parquet")).persist()
    # Landings of about 90 %, 1 %, 1 %, ... of the lines; the last one brings nothing new.
    place = F.greatest(F.pmod(F.xxhash64("src_file", "src_line"), F.lit(100)) - 89, F.lit(0))
    target = str(tmp_path)
    merge_batch(spark, target, kept.filter(place == 0), 0)
    first = set(current_respondents(spark, target).inputFiles())
    for batch in range(1, 11):
        merge_batch(spark, target, kept.filter(place == batch), batch)
    merge_batch(spark, target, kept.filter(place == 3), 11)
    merged = current_respondents(spark, target)
    assert first < set(merged.inputFiles())
    pieces = {path.split("/table/")[1].split("/")[0] for path in merged.inputFiles()}
    assert len(pieces) <= 6
    assert rows(merged) == rows(merge_responses(spark.read.parquet(f"{data_dir}/sf0.001/responses.parquet")).select(*merged.columns))


def test_streams_read_folders_and_resume(spark, data_dir, landings, tmp_path):
    expected = rows(streaming_response_counts_job(spark, f"{data_dir}/sf0.001"))
    assert rows(streaming_response_counts_job(spark, f"{landings}/all")) == expected
    # A second landing in the same folder is read on top of the first.
    folder = f"{tmp_path}/growing"
    spark.read.parquet(f"{landings}/one/responses.parquet").write.parquet(f"{folder}/responses.parquet")
    streaming_response_counts_job(spark, folder, f"{tmp_path}/state")
    spark.read.parquet(f"{landings}/two/responses.parquet").write.mode("append").parquet(f"{folder}/responses.parquet")
    assert rows(streaming_response_counts_job(spark, folder, f"{tmp_path}/state")) == expected


def test_load_without_a_loadable_line(spark, landings, tmp_path):
    spark.read.parquet(f"{landings}/one/responses.parquet").withColumn("respondent", F.lit("test")).write.parquet(
        f"{tmp_path}/responses.parquet")
    assert load_responses_job(spark, str(tmp_path), f"{tmp_path}/out").count() == 0
