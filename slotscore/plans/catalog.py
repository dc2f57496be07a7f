"""Named queries over a data folder, each a function of (spark, data_dir).

A data folder holds one Parquet dataset per table, named
``<data_dir>/<table>.parquet`` (a file or a partitioned folder):
``order_detail``, ``reviews`` and the stored fact tables
``slot_fact_store``, ``option_fact_store`` and ``product_fact_store``.

Unless stated otherwise a query covers country 'AR', run app 'RP' (order
lines of 'rappi', reviews of source 'RP') and all dates.  The ``*_recent``
queries cover the incremental window of ``as_of``: reviews of its month and
the month before, and order lines loaded since the first day of the month
before.  Every query returns a lazy DataFrame except where a save is the
point of the query; those write, then return the table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscore import config, session
from slotscore.functions import scalars, timeslots
from slotscore.operators import aggregates, grain, product_gate
from slotscore.operators.joins import join_orders_reviews as _join_orders_reviews
from slotscore.operators.joins import join_orders_reviews_apart
from slotscore.plans import audits, facts, items, job, reports, versions
from slotscore.plans.labelled import label_orders
from slotscore.schemas import KEYS, OPTION_FACT_SCHEMA, PRODUCT_FACT_SCHEMA, SCORES, SLOT_FACT_SCHEMA
from slotscore.sinks.parquet_table import ParquetFactTable, seed_table
from slotscore.sources import readers
from slotscore.streaming import fact_streams

COUNTRY = "AR"
APP = "RP"


def table_path(data_dir: str, table: str) -> str:
    """Location of ``table`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _as_of(as_of) -> dt.date:
    return config.as_date(as_of) if as_of is not None else dt.date.today()


# ---------------------------------------------------------------- inputs


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_order_detail(spark, table_path(data_dir, "order_detail"))


def review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_reviews(spark, table_path(data_dir, "reviews"))


def products_input(spark, data_dir, *, history=True, as_of=None, country=COUNTRY, app=APP, require=True):
    return readers.load_order_products(
        spark,
        table_path(data_dir, "order_detail"),
        country,
        app,
        history=history,
        as_of=None if history else _as_of(as_of),
        require=require,
    )


def reviews_input(spark, data_dir, *, history=True, as_of=None, country=COUNTRY, require=True):
    return readers.load_reviews(
        spark,
        table_path(data_dir, "reviews"),
        country,
        config.DEFAULT_REVIEW_APP,
        history=history,
        as_of=None if history else _as_of(as_of),
        require=require,
    )


# ----------------------------------------------------- row-level labels


def _per_line(spark, data_dir, name, expr) -> DataFrame:
    lines = order_lines(spark, data_dir)
    return lines.select("order_id", "created_datetime", expr.alias(name))


def order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with the calendar date of its order time."""
    return _per_line(spark, data_dir, "date", timeslots.order_date())


def order_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with the hour 0-23 of its order time."""
    return _per_line(spark, data_dir, "hour", timeslots.order_hour())


def slot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its time-of-day slot."""
    return _per_line(spark, data_dir, "slot_time", timeslots.slot_time())


def weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its weekday, Monday = 0."""
    return _per_line(spark, data_dir, "weekday", timeslots.weekday())


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its full English weekday name."""
    return _per_line(spark, data_dir, "day_name", timeslots.day_name())


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line flagged when placed from Friday 19:00 to Sunday."""
    return _per_line(spark, data_dir, "is_weekend", timeslots.is_weekend())


def is_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line flagged when placed on a working-week time."""
    return _per_line(spark, data_dir, "is_week", timeslots.is_week())


def slot_weektime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its week or weekend slot label."""
    return _per_line(spark, data_dir, "slot_weektime", timeslots.slot_weektime())


def inf_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line's topping price, and the price with NaN and infinities as null."""
    lines = order_lines(spark, data_dir)
    return lines.select(
        "order_id", "topping_price", scalars.inf_as_null(F.col("topping_price")).alias("topping_price_clean")
    )


def recode_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row's reason and its canonical label."""
    reviews = review_rows(spark, data_dir)
    return reviews.select("order_id", "option", scalars.recode_option(F.col("option")).alias("score_option"))


def rename_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row with ``option`` exposed as ``score_option``, not recoded."""
    return readers.rename_option(review_rows(spark, data_dir))


def filter_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line whose type is exactly 'product'."""
    return readers.filter_product_lines(order_lines(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line without the topping columns."""
    return readers.drop_topping_columns(order_lines(spark, data_dir))


# ----------------------------------------------------------------- scans


def scan_reviews_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All review rows of the country and review source."""
    return readers.scan_reviews(spark, table_path(data_dir, "reviews"), COUNTRY, config.DEFAULT_REVIEW_APP)


def scan_reviews_recent(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Review rows of the current and previous month of ``as_of``."""
    return readers.scan_reviews(
        spark, table_path(data_dir, "reviews"), COUNTRY, config.DEFAULT_REVIEW_APP,
        history=False, as_of=_as_of(as_of),
    )


def scan_orders_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order lines of the country and app."""
    return readers.scan_orders(spark, table_path(data_dir, "order_detail"), COUNTRY, APP)


def scan_orders_recent(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Order lines loaded since the first day of the month before ``as_of``."""
    return readers.scan_orders(
        spark, table_path(data_dir, "order_detail"), COUNTRY, APP, history=False, as_of=_as_of(as_of)
    )


def project_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scope's review rows, data columns only."""
    return readers.project_reviews(scan_reviews_history(spark, data_dir))


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's review input over all months."""
    return reviews_input(spark, data_dir)


def load_reviews_recent(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The job's review input over the incremental window."""
    return reviews_input(spark, data_dir, history=False, as_of=as_of)


def load_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's order input over all dates."""
    return products_input(spark, data_dir)


def load_order_products_recent(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The job's order input over the incremental window."""
    return products_input(spark, data_dir, history=False, as_of=as_of)


# ------------------------------------------------------- joined and labelled


def add_time_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded product lines with hour, slot, weekday and weekend labels."""
    return timeslots.add_time_slots(products_input(spark, data_dir))


def join_orders_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded product line paired with every review row of its order."""
    return _join_orders_reviews(products_input(spark, data_dir), reviews_input(spark, data_dir))


def labelled_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined rows with order date and time-slot labels."""
    return label_orders(join_orders_reviews(spark, data_dir))


def project_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows narrowed to order, keys and stars; fan-out visible."""
    return grain.project_fact_grain(labelled_order_reviews(spark, data_dir))


def distinct_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrowed rows without whole-row repeats."""
    joined = join_orders_reviews_apart(products_input(spark, data_dir), reviews_input(spark, data_dir))
    return grain.distinct_fact_rows(grain.project_fact_grain(label_orders(joined)))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct narrowed rows without null keys."""
    return grain.drop_null_keys(distinct_fact_rows(spark, data_dir))


# ------------------------------------------------------------ slot fact


def _inputs(spark, data_dir, history=True, as_of=None):
    return (
        products_input(spark, data_dir, history=history, as_of=as_of),
        reviews_input(spark, data_dir, history=history, as_of=as_of),
    )


def _slot_grain(spark, data_dir):
    return facts.slot_grain(*_inputs(spark, data_dir))


def _full_keys(df: DataFrame, *rest: str) -> DataFrame:
    return timeslots.decorate_keys(df).select(*KEYS, *rest)


def agg_scores_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star histogram per slot group."""
    agg = aggregates.agg_scores_by_slot(_slot_grain(spark, data_dir), keys=facts.COMPACT_KEYS)
    return _full_keys(agg, *SCORES)


def agg_orders_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count per slot group."""
    agg = aggregates.agg_orders_by_slot(_slot_grain(spark, data_dir), keys=facts.COMPACT_KEYS)
    return _full_keys(agg, "n_orders")


def _counts_scores(spark, data_dir) -> DataFrame:
    g = _slot_grain(spark, data_dir)
    counts = aggregates.agg_orders_by_slot(g, keys=facts.COMPACT_KEYS)
    scores = aggregates.agg_scores_by_slot(g, keys=facts.COMPACT_KEYS)
    return aggregates.join_counts_scores(counts, scores, keys=facts.COMPACT_KEYS)


def _slot_sums(spark, data_dir) -> DataFrame:
    return aggregates.agg_orders_and_scores(_slot_grain(spark, data_dir), keys=facts.COMPACT_KEYS)


def join_counts_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-slot order counts beside per-slot star sums."""
    return _full_keys(_counts_scores(spark, data_dir), "n_orders", *SCORES)


def score_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-slot counts with score_n_orders, the sum of the star counts."""
    out = aggregates.add_score_total(_slot_sums(spark, data_dir))
    return _full_keys(out, "n_orders", *SCORES, "score_n_orders")


def tag_app(spark: SparkSession, data_dir: str, app: str = "rappi") -> DataFrame:
    """Per-slot counts stamped with the run's app code."""
    out = scalars.tag_app(aggregates.add_score_total(_slot_sums(spark, data_dir)), app)
    return _full_keys(out, "n_orders", *SCORES, "score_n_orders", "app")


def fact_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot fact, all history."""
    lines, reviews = _inputs(spark, data_dir)
    return facts.slot_fact(lines, reviews, config.resolve_app(APP)[1])


def fact_slot_country_cl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot fact of country CL, all history."""
    lines = products_input(spark, data_dir, country="CL")
    return facts.slot_fact(lines, reviews_input(spark, data_dir, country="CL"), config.resolve_app(APP)[1])


def fact_slot_recent(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Slot fact over the incremental window of ``as_of``."""
    lines, reviews = _inputs(spark, data_dir, history=False, as_of=as_of)
    return facts.slot_fact(lines, reviews, config.resolve_app(APP)[1])


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot fact cast to its declared types; non-whole values fail."""
    return scalars.cast_to_schema(fact_slot(spark, data_dir), SLOT_FACT_SCHEMA)


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot fact with the date as a midnight timestamp."""
    return scalars.cast_date_to_timestamp(fact_slot(spark, data_dir))


# ---------------------------------------------------------- option fact


def agg_scores_by_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows and star histogram per slot group and reason."""
    g = facts.option_grain(*_inputs(spark, data_dir))
    agg = aggregates.agg_scores_by_option(g, keys=facts.COMPACT_KEYS)
    return _full_keys(agg, "score_option", "n_reviews", *SCORES)


def fact_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option fact, all history."""
    lines, reviews = _inputs(spark, data_dir)
    return facts.option_fact(lines, reviews, config.resolve_app(APP)[1])


def fact_options_recent(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Option fact over the incremental window of ``as_of``."""
    lines, reviews = _inputs(spark, data_dir, history=False, as_of=as_of)
    return facts.option_fact(lines, reviews, config.resolve_app(APP)[1])


# --------------------------------------------------------- product fact


def _product_rows(spark, data_dir) -> DataFrame:
    return facts.product_rows(*_inputs(spark, data_dir))


def agg_scores_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star histogram per slot group and product, before the gate."""
    return _full_keys(_product_rows(spark, data_dir), "product_name", *SCORES)


def window_product_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-gate product rows with their product's sale-date span."""
    spans = product_gate.window_product_span(_product_rows(spark, data_dir))
    return _full_keys(spans, "product_name", *SCORES, "n_reviews", "days_product")


def agg_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: total reviews and sale-date span."""
    return product_gate.agg_product_stats(_product_rows(spark, data_dir))


def review_coeff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: days of sales per review."""
    return product_gate.add_review_coeff(agg_product_stats(spark, data_dir))


def filter_product_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that pass the gate."""
    return product_gate.filter_product_gate(review_coeff(spark, data_dir))


def semi_join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-gate product rows of the products that pass the gate."""
    gated = product_gate.gate_products(_product_rows(spark, data_dir))
    return _full_keys(gated, "product_name", *SCORES, "n_reviews")


def fact_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product fact, all history."""
    lines, reviews = _inputs(spark, data_dir)
    return facts.product_fact(lines, reviews, config.resolve_app(APP)[1])


def fact_products_recent(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Product fact over the incremental window, gated on the window alone."""
    lines, reviews = _inputs(spark, data_dir, history=False, as_of=as_of)
    return facts.product_fact(lines, reviews, config.resolve_app(APP)[1])


def agg_refresh_cutoff(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Earliest date of each incremental fact batch."""
    parts = [
        ("slot", fact_slot_recent(spark, data_dir, as_of)),
        ("option", fact_options_recent(spark, data_dir, as_of)),
        ("product", fact_products_recent(spark, data_dir, as_of)),
    ]
    out = None
    for name, df in parts:
        one = df.agg(F.min("date").alias("cutoff")).select(F.lit(name).alias("fact"), "cutoff")
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------- reports


def ops_scores_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders and stars per branch, per brand and per country."""
    return reports.scores_by_level(fact_slot(spark, data_dir))


def ops_scores_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders and stars over all branches and brands."""
    return reports.scores_overall(fact_slot(spark, data_dir))


def ops_branch_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, mean stars and main complaint per branch and month."""
    return reports.branch_months(fact_slot(spark, data_dir), fact_options(spark, data_dir))


def ops_branch_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One settled name, brand and country per branch, over all order lines."""
    return reports.branch_master(order_lines(spark, data_dir))


def product_coeff_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th-50th percentiles of days per review across products."""
    return reports.coeff_percentiles(review_coeff(spark, data_dir))


def rating_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the scope's review rows per rating type."""
    reviews = readers.scan_reviews(spark, table_path(data_dir, "reviews"), COUNTRY, config.DEFAULT_REVIEW_APP)
    return reports.rating_type_share(reviews)


def ops_item_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and toppings with the review reasons they come with."""
    lines = scan_orders_history(spark, data_dir).where(F.col("type").isin("product", "topping"))
    return items.item_complaints(lines, reviews_input(spark, data_dir))


def ops_product_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars of every product, apart from the products ordered with it."""
    return items.product_stars(*_inputs(spark, data_dir))


def ops_facts_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact and month, how the stored rows of AR/RP differ from the facts
    rebuilt from all history."""
    rebuilt = {"slot": fact_slot, "option": fact_options, "product": fact_products}
    extra = {"slot": (), "option": ("score_option",), "product": ("product_name",)}
    out = None
    for name, fact in rebuilt.items():
        stored = spark.read.schema(job.FACT_SCHEMAS[name]).parquet(table_path(data_dir, STORED_TABLES[name]))
        stored = stored.where((F.col("country") == SCOPE["country"]) & (F.col("app") == SCOPE["app"]))
        one = audits.fact_drift(
            stored, fact(spark, data_dir), (*KEYS, *extra[name]), job.FACT_TOTALS[name], job.FACT_TABLE_NAMES[name]
        )
        out = one if out is None else out.union(one)
    return out


def ops_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why order lines and reviews of AR/RP don't count; the rejected rows go
    to a quarantine table in a fresh folder."""
    return audits.audit_sources(
        scan_orders_history(spark, data_dir), scan_reviews_history(spark, data_dir), session.new_work_dir(spark, "quarantine")
    )


def ops_facts_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot fact as every monthly run would have stored it; the versions of
    all three facts are written to tables in a fresh folder."""
    reviews = readers.rename_option(readers.recode_options(scan_reviews_history(spark, data_dir)))
    built = versions.fact_versions(products_input(spark, data_dir), reviews, SCOPE["app"])
    root = session.new_work_dir(spark, "versions")
    for name, rows in built.items():
        rows.write.parquet(f"{root}/{name}")
    return spark.read.schema(built["slot"].schema).parquet(f"{root}/slot")


# ------------------------------------------------------------ saves and runs
#
# These queries save into copies of the stored fact tables, made in a fresh
# folder under the session's shared work folder, and return the resulting
# table contents (or the run summary).  The stored tables in ``data_dir``
# are only read.

STORED_TABLES = {
    "slot": "slot_fact_store",
    "option": "option_fact_store",
    "product": "product_fact_store",
}

SCOPE = {"country": COUNTRY, "app": config.resolve_app(APP)[1]}


def working_copies(spark: SparkSession, data_dir: str, names=job.FACT_ORDER) -> dict[str, str]:
    """Copy the stored fact tables into the table layout in a fresh folder."""
    root = session.new_work_dir(spark, "facts")
    paths = {}
    for name in names:
        stored = spark.read.schema(job.FACT_SCHEMAS[name]).parquet(table_path(data_dir, STORED_TABLES[name]))
        paths[name] = f"{root}/{STORED_TABLES[name]}"
        seed_table(ParquetFactTable(spark, paths[name], job.FACT_SCHEMAS[name]), stored)
    return paths


def _slot_table(spark, data_dir) -> ParquetFactTable:
    return ParquetFactTable(spark, working_copies(spark, data_dir, ["slot"])["slot"], SLOT_FACT_SCHEMA)


def sink_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot table after replacing the AR/RP scope by the history batch."""
    table = _slot_table(spark, data_dir)
    table.replace(fact_slot(spark, data_dir), SCOPE)
    return table.read()


def sink_replace_unscoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot table after replacing all of it by the history batch."""
    table = _slot_table(spark, data_dir)
    table.replace(fact_slot(spark, data_dir), None)
    return table.read()


def sink_append(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The slot table after appending the incremental batch."""
    table = _slot_table(spark, data_dir)
    table.append(fact_slot_recent(spark, data_dir, as_of))
    return table.read()


def sink_refresh_from_date(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The slot table after refreshing the AR/RP scope from the batch's earliest date."""
    table = _slot_table(spark, data_dir)
    table.refresh_from_date(fact_slot_recent(spark, data_dir, as_of), SCOPE)
    return table.read()


def sink_refresh_unscoped(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The slot table after refreshing every scope from the batch's earliest date."""
    table = _slot_table(spark, data_dir)
    table.refresh_from_date(fact_slot_recent(spark, data_dir, as_of), None)
    return table.read()


def save_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The option table after a history save of the option fact."""
    path = working_copies(spark, data_dir, ["option"])["option"]
    table = ParquetFactTable(spark, path, OPTION_FACT_SCHEMA)
    table.replace(fact_options(spark, data_dir), SCOPE)
    return table.read()


def product_fact_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table after a history save of the product fact."""
    path = working_copies(spark, data_dir, ["product"])["product"]
    table = ParquetFactTable(spark, path, PRODUCT_FACT_SCHEMA)
    table.replace(fact_products(spark, data_dir), SCOPE)
    return table.read()


def option_fact_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The option table after an incremental save of the option fact."""
    path = working_copies(spark, data_dir, ["option"])["option"]
    table = ParquetFactTable(spark, path, OPTION_FACT_SCHEMA)
    table.refresh_from_date(fact_options_recent(spark, data_dir, as_of), SCOPE)
    return table.read()


def product_fact_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The product table after an incremental save of the product fact."""
    path = working_copies(spark, data_dir, ["product"])["product"]
    table = ParquetFactTable(spark, path, PRODUCT_FACT_SCHEMA)
    table.refresh_from_date(fact_products_recent(spark, data_dir, as_of), SCOPE)
    return table.read()


def _job_inputs(data_dir: str) -> job.JobInputs:
    return job.JobInputs(table_path(data_dir, "order_detail"), table_path(data_dir, "reviews"))


def ops_facts_history_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of a history run of the whole job for AR/RP."""
    tables = working_copies(spark, data_dir)
    params = config.RunParams(country=COUNTRY, app=APP, history=True)
    return job.run_facts_job(spark, _job_inputs(data_dir), tables, params)


def ops_facts_peya_history_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a history run for AR and app PEYA leaves stored in its scope."""
    tables = working_copies(spark, data_dir)
    params = config.RunParams(country=COUNTRY, app="PEYA", history=True)
    job.run_facts_job(spark, _job_inputs(data_dir), tables, params)
    return job.summarize_stored(spark, tables, {"country": COUNTRY, "app": params.app_tag})


def ops_facts_incremental_run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Summary of an incremental run of the whole job for AR/RP."""
    tables = working_copies(spark, data_dir)
    params = config.RunParams(country=COUNTRY, app=APP, history=False, as_of=_as_of(as_of))
    return job.run_facts_job(spark, _job_inputs(data_dir), tables, params)


def ops_facts_rerun_after_stop(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The slot table after an incremental run that stopped once the slot
    table was saved, followed by a full re-run."""
    tables = working_copies(spark, data_dir)
    params = config.RunParams(country=COUNTRY, app=APP, history=False, as_of=_as_of(as_of))
    job.run_facts_job(spark, _job_inputs(data_dir), tables, params, only=["slot"])
    job.run_facts_job(spark, _job_inputs(data_dir), tables, params)
    return ParquetFactTable(spark, tables["slot"], SLOT_FACT_SCHEMA).read()


def ops_facts_late_reviews(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The slot table after late ratings of orders before the incremental
    window reached all three stored facts."""
    tables = working_copies(spark, data_dir)
    params = config.RunParams(country=COUNTRY, app=APP, as_of=_as_of(as_of))
    job.run_late_reviews(spark, _job_inputs(data_dir), tables, params)
    return ParquetFactTable(spark, tables["slot"], SLOT_FACT_SCHEMA).read()


def ops_facts_all_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot facts of every country and app, from one history run over all scopes."""
    tables = working_copies(spark, data_dir)
    return job.run_all_scopes(spark, _job_inputs(data_dir), tables)["slot"]


# -------------------------------------------------------------- streams


def _stream_fact(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    root = session.new_work_dir(spark, f"{kind}-stream")
    # A glob, so that a table stored as one file streams like a folder of files.
    queries = fact_streams.start_fact_stream(
        spark,
        table_path(data_dir, "order_detail") + "*",
        table_path(data_dir, "reviews") + "*",
        f"{root}/table",
        f"{root}/checkpoint",
        kind,
        config.RunParams(country=COUNTRY, app=APP),
    )
    for query in queries:
        query.awaitTermination()
    return fact_streams.read_fact(spark, f"{root}/table", kind)


def slot_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot fact kept current by a streaming job over both inputs, after it
    has consumed every row available."""
    return _stream_fact(spark, data_dir, "slot")


def option_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option fact kept current by a streaming job, after all rows arrived."""
    return _stream_fact(spark, data_dir, "option")


def product_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated product fact over the rows kept by a streaming job."""
    return _stream_fact(spark, data_dir, "product")
