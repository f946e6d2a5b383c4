"""Laws the reports obey on whole tables."""

import os

import pyarrow.parquet as pq

from tabulon.plans import survey as S
from tabulon.plans import tokens as T


def _tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_counts_sum_to_total_and_report_order(spark, data_dir, scratch):
    rows = S.response_counts_job(spark, _tables(data_dir), out_dir=scratch).collect()
    total = [r for r in rows if r["is_total"]]
    groups = [r for r in rows if not r["is_total"]]
    assert len(total) == 1 and rows[0]["is_total"]
    assert sum(r["cnt"] for r in groups) == total[0]["cnt"]
    labels = [r["label"] for r in groups]
    named = [x for x in labels if x is not None]
    assert named == sorted(named, key=lambda x: x.encode("utf-8"))
    assert labels[len(named):] == [None] * (len(labels) - len(named))


def test_top_k_is_a_prefix_of_the_ranking(spark, data_dir, scratch):
    top = [(r["token"], r["cnt"]) for r in T.top_choices_job(spark, _tables(data_dir), 10, out_dir=scratch).collect()]
    folder = os.path.join(scratch, "ranking")
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(folder)) if f.startswith("part-"))
    ranking = []
    for line in text.split("\n")[:10]:
        token, cnt = line.rsplit("\t", 1)
        ranking.append((token, int(cnt)))
    assert ranking == top


def test_partition_laws_on_whole_table(spark, data_dir, scratch):
    tables = _tables(data_dir)
    report = S.partition_report_job(spark, tables, 4, out_dir=scratch).collect()
    usable = [r for r in S.response_counts_job(spark, tables, out_dir=scratch + "/c").collect() if r["is_total"]][0]["cnt"]
    for strategy in ("standard", "partition"):
        part = sorted((r["partition_number"], r["number_of_records"]) for r in report if r["strategy"] == strategy)
        assert [p for p, _ in part] == [0, 1, 2, 3]
        assert sum(n for _, n in part) == usable
        if strategy == "standard" and usable >= 400:
            assert all(abs(n - usable / 4) <= usable / 8 for _, n in part)
    census = S.partition_census_job(spark, tables).collect()
    assert sum(r["number_of_records"] for r in census) == pq.ParquetFile(os.path.join(tables, "responses.parquet")).metadata.num_rows
