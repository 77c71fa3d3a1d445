"""Loads that build on each other: from files, night after night, and rows that targets refuse."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablesync.plans import users
from tablesync.schemas import DOC_USERS
from tablesync.sources.json_lines import scan_inferred
from tests.conftest import bag


def _write_files(spark, folder, lines_dir):
    """The landed lines as files under the paths they came from."""
    for r in spark.read.parquet(f"{folder}/activity_lines.parquet").groupBy("source_file").agg(
            F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines")).collect():
        path = lines_dir / r.source_file
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{x.line}\n" for x in r.lines).encode())


def test_load_from_files_into_a_lasting_collection(spark, sf_small, tmp_path):
    _write_files(spark, sf_small, tmp_path / "lines")
    target = f"{tmp_path}/target"
    from_files = users.etl_users(spark, sf_small, f"{tmp_path}/lines", target)
    assert bag(from_files.collect()) == bag(users.etl_users(spark, sf_small).collect())
    assert from_files.where("appended").count() > 0
    again = users.etl_users(spark, sf_small, f"{tmp_path}/lines", target)
    assert again.where("appended").count() == 0 and again.count() == from_files.count()


def test_nightly_loads_add_up_to_one_load(spark, sf_odd, tmp_path):
    loads = users.etl_users_nightly(spark, sf_odd, f"{tmp_path}/target").orderBy("load_date").collect()
    at_once = users.etl_users(spark, sf_odd)
    stored = spark.read.schema(DOC_USERS).parquet(f"{sf_odd}/doc_users.parquet").count()
    for load in loads:
        stored += load.n_appended
        assert load.n_documents == stored and load.n_rejected == load.n_missing - load.n_appended
    kept = users.doc_target(spark, sf_odd, f"{tmp_path}/target").read().select("user_id", "login", "url")
    assert bag(kept.collect()) == bag(at_once.select("user_id", "login", "url").collect())
    assert sum(load.n_batch for load in loads) == users.scan_json_schema(spark, sf_odd).count()


def test_fanout_keeps_refused_rows_with_reasons(spark, sf_odd, tmp_path):
    report = users.sink_fanout(spark, sf_odd, f"{tmp_path}/run").collect()
    for r in report:
        refused = spark.read.parquet(f"{tmp_path}/run/rejects/{r.target}")
        assert refused.count() == r.n_rejected > 0
        assert refused.where(F.size("reasons") == 0).count() == 0


def test_inferred_fields_can_be_selected(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"actor":{"id":1,"gravatar_id":"a"}}\n[{"actor":{"gravatar_ID":"b"}},{"actor":{"id":4}}]\n{bad\n')
    got = scan_inferred(spark, str(tmp_path)).select("actor.id", "actor.gravatar_id", "actor.gravatar_id_2", "_corrupt_record")
    assert bag(got.collect()) == bag([(1, "a", None, None), (None, None, "b", None), (4, None, None, None), (None, None, None, "{bad")])
