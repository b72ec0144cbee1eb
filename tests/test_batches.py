"""Tables that grow batch by batch: repeated batches, lookups of earlier rows, and the ranges they read."""

from __future__ import annotations

from civitas.sources import batches as B


def _frame(spark, *rows):
    return spark.createDataFrame(rows, "id long, v string")


def test_repeated_batch_replaces_its_rows(spark, tmp_path):
    table = str(tmp_path / "t")
    schema = _frame(spark).schema
    B.start_table(spark, table, schema)
    assert B.read_batches(spark, table, schema).count() == 0
    B.write_batch(_frame(spark, (1, "a"), (2, "b")), table, 0)
    B.write_batch(_frame(spark, (1, "c")), table, 0)
    assert [tuple(r) for r in B.read_batches(spark, table, schema).collect()] == [(1, "c", 0)]


def test_lookup_reads_only_the_ranges_of_the_batch(spark, tmp_path, capsys):
    table, far = str(tmp_path / "t"), 5 * B.RANGE_KEYS
    B.write_keyed_batch(_frame(spark, (1, "a"), (2, "b"), (far, "c"), (None, "d")), table, 0, "id")
    known = B.write_keyed_batch(_frame(spark, (2, "e"), (3, "f"), (None, "g")), table, 1, "id")
    rows = sorted(known.collect(), key=str)
    assert {tuple(r) for r in rows} == {(2, "b", 0), (2, "e", 1), (3, "f", 1), (None, "g", 1)} and len(rows) == 4
    known.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert any("range" in line for line in filters)
