"""Restartable Structured Streaming versions of the table jobs.

Each job reads one input table as a stream (new parquet files in its folder
are new micro-batches) and keeps a result table current.  Exactly-once comes
from two pieces:

* per-key state that an aggregate can express (first insertion of an edge,
  latest figure of a route month, last evidence operation of a case node,
  asked questions already seen) lives in Spark's checkpointed state store, so
  late and out-of-order rows are folded in correctly after any restart;
* every ``foreachBatch`` commit is keyed by the micro-batch id - a folder
  ``batch=<id>`` holding the rows the batch appends or changes - so a batch
  replayed after a failure overwrites its own output instead of adding to it.

Keyed tables are plain Parquet (``civitas.sources.batches``): a batch adds only the
rows of the keys it changes, and readers take each key's latest row or sum.

Every job runs with ``trigger(availableNow=True)``: it processes what has
arrived, commits, and stops; running it again resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.dates import iso_week, leading_date, year_text
from civitas.functions.flags import category_flag
from civitas.operators import bayes as B
from civitas.operators.latest import latest_by
from civitas.plans import incident_lines as IL
from civitas.plans import questions as QS
from civitas.session import fresh_dir
from civitas.sources.batches import read_batches, start_table, write_batch, write_keyed_batch
from civitas.sources.lines import first_line
from civitas.sources.streams import read_stream
from civitas.sources.tables import materialize, read_table

BatchHook = Callable[[int], None]


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append", on_batch: BatchHook | None = None) -> None:
    def batch(df: DataFrame, batch_id: int) -> None:
        if on_batch is not None:
            on_batch(batch_id)
        handler(df, batch_id)

    query = (stream.writeStream.outputMode(mode).foreachBatch(batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _keep_latest(stream: DataFrame, table: str, keys: list[str], checkpoint: str, on_batch: BatchHook | None) -> DataFrame:
    """Add the changed rows of ``stream`` to ``table`` batch by batch; return the latest row of each key."""
    start_table(stream.sparkSession, table, stream.schema)
    _run(stream, lambda df, b: write_batch(df, table, b), checkpoint, "update", on_batch)
    return latest_by(read_batches(stream.sparkSession, table, stream.schema), keys, "batch").drop("batch")


def _dirs(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    out_dir = out_dir or fresh_dir(spark, name)
    return out_dir, f"{out_dir}/_checkpoint"


# ---------------------------------------------------------------- graph


def stream_directed_edges(spark: SparkSession, base: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None, on_batch: BatchHook | None = None) -> DataFrame:
    """Keep the deduplicated directed edge table current; the smallest edge_seq's weight wins."""
    out_dir, ck = _dirs(spark, "stream_directed_edges", out_dir)
    edges = read_stream(spark, base, "graph_edges", max_files_per_trigger)
    agg = edges.groupBy("src", "dst").agg(
        F.min_by(F.coalesce(F.col("weight"), F.lit(1.0)), "edge_seq").alias("weight"),
        F.min("edge_seq").alias("first_seq"))
    return _keep_latest(agg, f"{out_dir}/edges", ["src", "dst"], ck, on_batch)


MEMBER_SCHEMA = "vertex string, list string, other string, seq long, batch long, part int"
LIST_SCHEMA = "vertex string, parents array<string>, neighbors array<string>, batch long"


def stream_graph_tables(spark: SparkSession, base: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
                        on_batch: BatchHook | None = None, parts: int = 64) -> DataFrame:
    """Keep every vertex's parents and neighbours, by first insertion, current as edge insertions arrive.

    The state store holds the first insertion of each list member, so one that arrives
    late moves forward.  A batch appends its changed members to ``members`` and
    the new lists of the vertices they belong to to ``lists``; it reads only the parts of
    ``members`` that hold those vertices.  Of several lists of a vertex the one of the
    latest batch counts.  A batch repeated after a failure appends the same rows again, which changes nothing.
    """
    out_dir, ck = _dirs(spark, "stream_graph_tables", out_dir)
    members, lists = f"{out_dir}/members", f"{out_dir}/lists"

    def member(vertex: str, kind: str, other: str):
        return F.struct(F.col(vertex).alias("vertex"), F.lit(kind).alias("list"), F.col(other).alias("other"), F.col("edge_seq").alias("seq"))

    edges = read_stream(spark, base, "graph_edges", max_files_per_trigger)
    first = (edges.select(F.inline(F.array(member("dst", "parents", "src"), member("dst", "neighbors", "src"), member("src", "neighbors", "dst"))))
             .groupBy("vertex", "list", "other").agg(F.min("seq").alias("seq")))

    def update(changed: DataFrame, batch_id: int) -> None:
        (changed.select("*", F.lit(batch_id).cast("long").alias("batch"), F.pmod(F.xxhash64("vertex"), F.lit(parts)).cast("int").alias("part"))
         .write.mode("append").partitionBy("part").parquet(members))
        written = spark.read.schema(MEMBER_SCHEMA).parquet(members).where(F.col("batch") <= batch_id)
        new = written.where(F.col("batch") == batch_id)
        touched = [r.part for r in new.select("part").distinct().collect()]  # at most ``parts`` numbers
        own = (written.where(F.col("part").isin(touched)).join(new.select("vertex").distinct(), "vertex", "left_semi")
               .groupBy("vertex", "list", "other").agg(F.min("seq").alias("seq")))
        ordered = [F.transform(F.array_sort(F.collect_list(F.when(F.col("list") == kind, F.struct("seq", "other")))), lambda m: m["other"]).alias(kind)
                   for kind in ("parents", "neighbors")]
        own.groupBy("vertex").agg(*ordered).withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(lists)

    _run(first, update, ck, "update", on_batch)
    declared = read_table(spark, base, "graph_vertices").select("vertex").distinct()
    empty = F.array().cast("array<string>")
    latest = latest_by(spark.read.schema(LIST_SCHEMA).parquet(lists), ["vertex"], "batch")
    return declared.join(latest, "vertex", "full").select(
        "vertex", F.coalesce("parents", empty).alias("parents"), F.coalesce("neighbors", empty).alias("neighbors"))


# ---------------------------------------------------------------- routes


def stream_latest_series_points(spark: SparkSession, base: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None,
                                on_batch: BatchHook | None = None) -> DataFrame:
    """Keep current route figures: the latest recorded non-null count per route and month."""
    out_dir, ck = _dirs(spark, "stream_latest_series_points", out_dir)
    pts = read_stream(spark, base, "series_points", max_files_per_trigger).filter(F.col("passengers").isNotNull())
    agg = pts.groupBy("series_id", "period").agg(
        F.max_by(F.struct("passengers", "recorded_at"), "recorded_at").alias("r"))
    flat = agg.select("series_id", "period", "r.passengers", "r.recorded_at")
    return _keep_latest(flat, f"{out_dir}/figures", ["series_id", "period"], ck, on_batch)


# ---------------------------------------------------------------- incident lines


def stream_incident_ingest(spark: SparkSession, base: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None, on_batch: BatchHook | None = None) -> DataFrame:
    """Ingest export lines into the typed incident table, quarantining invalid lines.

    The header is the table's first line; it is fixed by the first batch and
    kept next to the output.  Valid records and quarantined lines are written
    per batch, so a replayed batch replaces its own rows.
    """
    out_dir, ck = _dirs(spark, "stream_incident_ingest", out_dir)
    header_dir = f"{out_dir}/header"

    def handle(df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            first_line(df).write.mode("overwrite").parquet(header_dir)
        p = IL.parsed(df.select("line_id", "line"), spark.read.parquet(header_dir))
        p.persist()
        IL.valid_records(p).write.mode("overwrite").parquet(f"{out_dir}/records/batch={batch_id}")
        IL.quarantined(p).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        p.unpersist()

    _run(read_stream(spark, base, "incident_lines", max_files_per_trigger), handle, ck, "append", on_batch)
    return spark.read.schema(
        "line_id long, incident_id long, occurred_at timestamp_ntz, primary_type string, arrest boolean, beat string,"
        " batch long").parquet(f"{out_dir}/records").drop("batch")


# ---------------------------------------------------------------- incidents panel


def _panel_changes(versions: DataFrame, year: int) -> DataFrame:
    """What incident versions add to the panel (``sign`` 1) or take from it (-1)."""
    day = leading_date(F.col("date_text"))
    return (versions.select(F.col("beat").alias("key"), iso_week(day).alias("week"), year_text(day).alias("year"), "sign",
                            (category_flag(F.col("primary_type")) * F.col("sign")).alias("flagged"))
            .where(F.col("key").isNotNull() & (F.col("year") == f"{year:04d}"))
            .groupBy("key", "week").agg(F.sum("sign").cast("long").alias("total"), F.sum("flagged").cast("long").alias("n_flagged")))


def stream_weekly_beat_panel(spark: SparkSession, base: str, out_dir: str | None = None, year: int = 2015,
                             max_files_per_trigger: int | None = None, on_batch: BatchHook | None = None) -> DataFrame:
    """Keep the weekly beat panel current while incident versions stream in.

    Per batch, the newest version of each incident in it is compared with the newest one
    before; only the key ranges of the batch's incidents are read.  A strictly newer version
    adds to the panel and takes back what the replaced one had added.  The batch
    writes just these changes of counts, and the panel is their sum.
    """
    out_dir, ck = _dirs(spark, "stream_weekly_beat_panel", out_dir)
    versions_dir, panel_dir = f"{out_dir}/versions", f"{out_dir}/panel"
    fields = ["beat", "date_text", "primary_type"]

    def handle(df: DataFrame, batch_id: int) -> None:
        newest = latest_by(df.select("incident_id", "updated_on", *fields), ["incident_id"], "updated_on")
        known = write_keyed_batch(newest, versions_dir, batch_id, "incident_id")
        new = known.where(F.col("batch") == batch_id)
        old = latest_by(known.where(F.col("batch") < batch_id), ["incident_id"], "updated_on").select(
            "incident_id", F.col("updated_on").alias("replaced_on"), F.struct(*fields, F.lit(-1).alias("sign")).alias("replaced"))
        changed = new.join(old, "incident_id", "left").where(F.col("replaced_on").isNull() | (F.col("updated_on") > F.col("replaced_on")))
        both = changed.select(F.inline(F.array(F.struct(*fields, F.lit(1).alias("sign")), F.col("replaced"))))
        write_batch(_panel_changes(both, year), panel_dir, batch_id)

    panel = spark.createDataFrame([], "key string, week int, total long, n_flagged long").schema
    start_table(spark, panel_dir, panel)
    _run(read_stream(spark, base, "incidents", max_files_per_trigger), handle, ck, "append", on_batch)
    sums = read_batches(spark, panel_dir, panel).groupBy("key", "week").agg(F.sum("total").alias("total"), F.sum("n_flagged").alias("n_flagged"))
    return sums.where("total > 0").select("key", "week", "total", (F.col("total") - F.col("n_flagged")).alias("n_other"), "n_flagged")


# ---------------------------------------------------------------- questions


def stream_answer_questions(spark: SparkSession, base: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None, on_batch: BatchHook | None = None) -> DataFrame:
    """Answer incoming questions as they arrive, each ask_id once however often it is repeated.

    The bank is indexed once per run; a batch only reads the index.
    """
    out_dir, ck = _dirs(spark, "stream_answer_questions", out_dir)
    index = QS.bank_index(QS._bank(spark, base))
    answers = read_table(spark, base, "bank_answers")
    generic = read_table(spark, base, "generic_answers")
    asked = read_stream(spark, base, "asked_questions", max_files_per_trigger).select("ask_id", "text") \
        .dropDuplicates(["ask_id"])

    def handle(df: DataFrame, batch_id: int) -> None:
        QS.answer_batch(index, answers, generic, df).write.mode("overwrite").parquet(f"{out_dir}/answers/batch={batch_id}")

    _run(asked, handle, ck, "append", on_batch)
    return spark.read.schema("ask_id long, position int, source string, answer string, batch long") \
        .parquet(f"{out_dir}/answers").drop("batch")


# ---------------------------------------------------------------- networks


def stream_case_marginals(spark: SparkSession, base: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None, on_batch: BatchHook | None = None) -> DataFrame:
    """Keep every case's marginals current as evidence operations stream in.

    Valid operations are folded per (case, node) by the largest evidence_id in
    the state store, so late or out-of-order rows land in log order.  Each
    batch writes the evidence it changed, reads the key ranges of the cases it
    touched and writes their new marginals; the first batch scores every case.
    What counts is found case by case: of each case, all rows of the last batch that scored it.
    """
    out_dir, ck = _dirs(spark, "stream_case_marginals", out_dir)
    ev_dir, marg_dir = f"{out_dir}/evidence", f"{out_dir}/marginals"
    defs = read_table(spark, base, "bn_nodes")
    cases = read_table(spark, base, "bn_cases").select("case_id", "network")
    repeated = not cases.groupBy("case_id").count().where("count > 1").isEmpty()
    known = B.valid_definitions(defs).select("network").distinct()
    states = B.node_lookup(B.valid_definitions(defs))
    ev = read_stream(spark, base, "bn_evidence", max_files_per_trigger)
    valid = ev.join(cases, "case_id").join(states, ["network", "node"]).filter(
        (F.col("action") != "set") | F.array_contains("states", F.col("state")))
    last = valid.groupBy("case_id", "node").agg(F.max_by(F.struct("action", "state"), "evidence_id").alias("op")) \
        .select("case_id", "node", F.col("op.action").alias("action"), F.col("op.state").alias("state"))

    def score(case_rows: DataFrame, current: DataFrame) -> DataFrame:
        pats = B.case_patterns(case_rows.join(known, "network", "left_semi"), current)
        scores = B.score_patterns(pats.select("network", "pattern").distinct(), defs)
        return pats.join(scores, ["network", "pattern"]).select("case_id", "node", "state", "p")

    def handle(df: DataFrame, batch_id: int) -> None:
        evidence = latest_by(write_keyed_batch(df, ev_dir, batch_id, "case_id"), ["case_id", "node"], "batch")
        current = evidence.where("action = 'set'").select("case_id", "node", "state")
        # A case's marginals cover all nodes and states of its network, so new rows replace all earlier ones of the case.
        touched = cases if batch_id == 0 else cases.join(df.select("case_id").distinct(), "case_id", "left_semi")
        scored = score(touched, current)
        write_batch(scored.dropDuplicates(["case_id", "node", "state"]) if repeated else scored, marg_dir, batch_id)

    marginals = spark.createDataFrame([], "case_id long, node string, state string, p double").schema
    start_table(spark, marg_dir, marginals)
    _run(last, handle, ck, "update", on_batch)
    written = read_batches(spark, marg_dir, marginals)
    if written.isEmpty():  # no evidence has arrived
        return score(cases, spark.createDataFrame([], "case_id long, node string, state string"))
    # Written first, so that Spark knows its size: while few cases were scored again, the marginals need no shuffle.
    again = materialize(spark, written.where("batch > 0").groupBy("case_id").agg(F.max("batch").alias("last")), "rescored_cases")
    return (written.join(again, "case_id", "left").where(F.col("batch") == F.coalesce("last", F.lit(0)))
            .select("case_id", "node", "state", "p"))
