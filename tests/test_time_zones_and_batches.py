"""UTC dates in any session time zone, hot keys, and batch files with other columns."""

import pytest
from pyspark.sql import functions as F

from panelprop.operators.joins import hot_keys
from panelprop.plans import audits, embeddings, gold, registry, silver, survey
from panelprop.plans.settings import CLIENT_KEY, PERIOD_COL
from panelprop.sources.registry import ModelRegistry
from panelprop.sources.tables import read_table


@pytest.mark.parametrize("job", [silver.responder_silver_table, audits.class_balance, audits.not_null_check, audits.timestamp_period_alignment])
def test_responder_dates_do_not_depend_on_the_session(spark, sf_dir, job):
    rows = []
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows.append(sorted(map(str, job(spark, sf_dir).collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0] and rows[0] == rows[1] == rows[2]


def test_placeholder_client_is_a_hot_key_of_the_serving_table(spark, sf_dir):
    members = silver.members_silver(read_table(spark, sf_dir, "member_snapshots"), training=False)
    keys = [CLIENT_KEY, PERIOD_COL]
    placeholder = members.where(F.col(CLIENT_KEY) == "0000000000").select(F.xxhash64(*keys)).first()[0]
    assert hot_keys(members, keys) == [placeholder]
    assert "_salt" in gold.build_gold_serving(spark, sf_dir)._jdf.queryExecution().toString()


def test_rows_without_a_label_are_majority_rows(spark, tmp_path):
    spark.createDataFrame([(1, [0.0], 0), (2, [1.0], 3), (3, [2.0], None)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert {r.vec_id: r.y for r in embeddings.embedding_rows(spark, str(tmp_path)).collect()} == {1: 1, 2: 0, 3: 0}


def test_batch_columns_are_matched_by_name(spark, tmp_path):
    schema = "Id string, idhogar string, time_period int, escolari int, age int, source_file string, loaded_at timestamp"
    path = str(tmp_path / "survey_wave1_b1.csv")
    with open(path, "w") as file:
        file.write("age,extra,Id,idhogar,time_period,escolari,source_file,loaded_at\n40,zz,p1,h1,1,9,survey_wave1_b1.csv,2024-01-01 00:00:00\n")
    declared = spark.createDataFrame([], schema).schema
    table, _, _ = survey.ingest_batch_files(spark, [path], declared, str(tmp_path / "bronze"))
    row = table.current().first()
    assert (row.age, row.escolari, row.Id) == (40, 9, "p1") and "extra" not in table.current().columns
    guard = spark.read.parquet(str(tmp_path / "bronze" / "_guards")).first()
    assert (guard.rows, guard.mismatched) == (1, 0)


def test_a_validation_records_only_its_own_promotions(spark, sf_dir, tmp_path):
    registry.champion_validation(spark, sf_dir, str(tmp_path))
    first = spark.read.parquet(f"{tmp_path}/alias_events").count()
    registry.champion_validation(spark, sf_dir, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/alias_events").count() == 2 * first


def test_registry_is_empty_only_if_never_written(spark, tmp_path):
    assert ModelRegistry(spark, str(tmp_path / "none")).versions().count() == 0
