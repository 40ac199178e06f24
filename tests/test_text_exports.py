"""Snapshots exported as text, and the import of another installation's dump."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from marketlens.sources.dump import dump_tables
from marketlens.sources.ingest import check_table
from marketlens.sources.schemas import SOURCE_EXPORT
from marketlens.sources.tables import load_tables, read_table


def _as_text(field):
    if isinstance(field.dataType, T.ArrayType):
        return F.to_json(field.name).alias(field.name)
    value = F.col(field.name).cast("int") if isinstance(field.dataType, T.BooleanType) else F.col(field.name)
    return value.cast("string").alias(field.name)


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_exports_equal_parquet(spark, tiny, fmt):
    t, folder = load_tables(spark, tiny), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("users", "services", "requests"):
        texts = t[name].select(*map(_as_text, t[name].schema))
        options = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        texts.write.options(**options if fmt == "csv" else {}).format(fmt).save(f"{folder}/{name}.{fmt}")
        found = load_tables(spark, folder, fmt)[name]
        assert found.schema == t[name].schema
        assert sorted(map(repr, found.collect())) == sorted(map(repr, t[name].collect()))
        assert read_table(spark, folder, name, fmt).where(F.size("unread") > 0).count() == 0


def test_dump_lines_become_rows_or_go_to_the_quarantine(spark):
    """Made-up lines: a good booking, one cut short, one with an unreadable price, one of an unknown provider."""
    booking = ["1", "7", "40", "2026-01-08 21:48:42", "2026-01-22", "14:00", r"\N", "", "aceptado", "1",
               r"\N", "12.5", r"\N", r"\N", r"\N"]
    lines = [("Servicios", booking), ("Servicios", ["2", *booking[1:-1]]),
             ("Servicios", ["3", *booking[1:11], "mucho", *booking[12:]]), ("Servicios", ["4", "7", "41", *booking[3:]]),
             ("Profesionales", ["5", "40", *[r"\N"] * 13]), ("Prof_Oficio", ["1", "5", "2", "3"]),
             ("Prof_Especialidad", ["1", "5", "2"])]
    tables = dump_tables(spark.createDataFrame([(n, *line) for n, line in enumerate(lines)], SOURCE_EXPORT))
    rows = {r.id: r for r in check_table(tables["services"], "services").collect()}
    assert {n: r.rules for n, r in rows.items()} == {
        1: [], 2: ["unreadable:line"], 3: ["unreadable:total_price"], 4: ["not_null:professional_id"]}
    good = rows[1]
    assert (good.professional_id, good.active, good.total_price, good.notes, good.address_id) == (5, True, 12.5, "", None)
    assert {(r.id, r.kind) for r in tables["pro_skills"].collect()} == {(2, "trade"), (3, "specialty")}
