"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``order_lines``, ``order_file_lines``, ``order_messages`` as Parquet) and
returns the job's result as a DataFrame.  Jobs with side outputs write them
to a fresh location under the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import cleanse, curate, raw, reports
from orderflow.plans.layers import LayerTargets, RunResult, run_pipeline
from orderflow.session import scratch_path, stage
from orderflow.sources import read_table


# --------------------------------------------------------------------------- inputs


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order-line text rows."""
    return read_table(spark, folder, "order_lines")


def order_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines of the exported order files."""
    return read_table(spark, folder, "order_file_lines")


def order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line messages of the topic."""
    return read_table(spark, folder, "order_messages")


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw layer rows, computed lazily (no sinks)."""
    return raw.raw_layer(order_lines(spark, folder))


def cleansed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed layer rows with default options, computed lazily (no sinks)."""
    return cleanse.cleansed_layer(raw_rows(spark, folder))


def curated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Curated layer rows with default options, computed lazily (no sinks)."""
    return curate.curated_layer(cleansed_rows(spark, folder))


def run_targets(spark: SparkSession, name: str) -> LayerTargets:
    """Fresh output folders and a fresh catalog database for one run of a job."""
    root = scratch_path(spark, name)
    database = f"orderflow_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/catalog'")
    return LayerTargets.under(root, database)


def pipeline_run(spark: SparkSession, folder: str, name: str = "order_flow") -> RunResult:
    """Run the three layers with all their outputs over the folder's order lines."""
    return run_pipeline(order_lines(spark, folder), run_targets(spark, name))


# --------------------------------------------------------------------------- layers


def raw_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Raw layer, stored as table and CSV folder; returns the stored rows."""
    from orderflow.plans.layers import run_raw_layer

    return run_raw_layer(order_lines(spark, folder), run_targets(spark, "raw_layer")).raw


def cleansed_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed layer over the stored raw layer, stored as table and CSV folder."""
    from orderflow.plans.layers import run_cleansed_layer, run_raw_layer

    targets = run_targets(spark, "cleansed_layer")
    result = run_raw_layer(order_lines(spark, folder), targets)
    return run_cleansed_layer(result.raw, targets, result=result).cleansed


def curated_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Curated layer over the stored cleansed layer, with both reports stored."""
    return pipeline_run(spark, folder, "curated_layer").curated


def order_flow_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all three layers with their outputs; return the stored top-products report."""
    return pipeline_run(spark, folder, "order_flow_run").category


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the repaired rows, before the NA fill."""
    return cleanse.profile_missing(cleanse.repair(raw_rows(spark, folder)))


# --------------------------------------------------------------------------- reports


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest net sales, with their gross sales."""
    return reports.top_products(curated_rows(spark, folder))


def top_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten (product, category) pairs with the highest net sales, ranked over all pairs."""
    return reports.top_product_categories(curated_rows(spark, folder))


def net_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units, gross and net sales per product category."""
    return reports.net_sales_by_category(curated_rows(spark, folder))


def top_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten subcategories with the highest net sales."""
    return reports.top_subcategories(curated_rows(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's ten products with the highest net sales."""
    return reports.top_products_per_category(curated_rows(spark, folder))


def top_products_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales region's five products with the highest net sales."""
    return reports.top_products_per_region(curated_rows(spark, folder))


def net_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, distinct orders, gross, discount and net sales per sales region."""
    return reports.net_sales_by_region(curated_rows(spark, folder))


def sales_by_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, discounted lines, gross, discount and net sales per promotion."""
    return reports.sales_by_promotion(curated_rows(spark, folder))


def discount_flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Discounted against undiscounted lines: counts, gross, discount and net sales."""
    return reports.discount_flag_summary(curated_rows(spark, folder))


def monthly_net_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, distinct orders, gross and net sales per calendar month of the order date."""
    return reports.monthly_net_sales(curated_rows(spark, folder))


def monthly_sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How files that arrived later changed the net sales of earlier order months."""
    typed = raw.conform_types(raw.project_order_lines(order_lines(spark, folder), keep=("received_at",)))
    return reports.monthly_sales_restatements(curate.curated_layer(cleanse.cleansed_layer(typed, dedup=False)))


def net_sales_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly net sales per region beside the same month of the previous year."""
    return reports.net_sales_year_over_year(curated_rows(spark, folder))


def net_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Net and gross sales by region, category and product with subtotals and a grand total."""
    return reports.net_sales_rollup(curated_rows(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units, gross and net sales per order number."""
    return reports.order_totals(curated_rows(spark, folder))


def largest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten orders with the highest gross sales."""
    return reports.largest_orders(reports.order_totals(curated_rows(spark, folder)))


def distinct_products_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct products and orders per sales region."""
    return reports.distinct_products_by_region(curated_rows(spark, folder))


def product_first_last_order(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order date, lines and distinct orders per product."""
    return reports.product_first_last_order(curated_rows(spark, folder))


def running_net_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net sales per region with a running total over the dates."""
    return reports.running_net_sales_by_region(curated_rows(spark, folder))


def pareto_products(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest set of top products earning at least 80% of all net sales."""
    return reports.pareto_products(curated_rows(spark, folder))


def color_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each colour's share of its category's cleansed lines."""
    return reports.color_share_by_category(cleansed_rows(spark, folder))


def net_sales_region_category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per sales region with one column per product category and a row total."""
    return reports.net_sales_pivot(curated_rows(spark, folder))


def product_category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products filed under more than one category (the cause of split report rows)."""
    return reports.product_category_conflicts(cleansed_rows(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought in the same order, how often, and how much more often than by chance."""
    from orderflow.operators import baskets

    return baskets.products_bought_together(cleansed_rows(spark, folder))


def ship_delay_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Order-to-ship days and late or early shipments per sales region."""
    return reports.ship_delay_by_region(raw_rows(spark, folder))


def stale_sales_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines whose stated sales amount differs from quantity times unit price."""
    return reports.stale_sales_amounts(raw_rows(spark, folder))


def deduplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct typed order line with its number of copies."""
    return reports.deduplicate_order_lines(raw_rows(spark, folder))


# --------------------------------------------------------------------------- name clean-up


def split_size(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed names split at the first hyphen into name and size."""
    return cleanse.split_size(cleansed_rows(spark, folder))


def color_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed lines per colour value."""
    return cleanse.color_counts(cleansed_rows(spark, folder))


def color_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct colour values of the cleansed lines."""
    return cleanse.color_vocabulary(cleansed_rows(spark, folder))


def strip_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed names with every known colour word and hyphen-space pair deleted."""
    return cleanse.strip_colors(cleansed_rows(spark, folder))


def dormant_name_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Size split, then colour stripping of the cleansed names (colour counts are stored as a side output)."""
    cleaned, counts = cleanse.dormant_name_cleanup(cleansed_rows(spark, folder))
    counts.write.mode("overwrite").parquet(scratch_path(spark, "color_counts"))
    return cleaned


# --------------------------------------------------------------------------- amplification


def _text_lines(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.schema import ORDER_COLUMNS

    return order_lines(spark, folder).select(*ORDER_COLUMNS)


def add_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """The order-file rows numbered densely from zero in the amplifier's fixed order."""
    from orderflow.operators import amplify

    return amplify.add_ordinal(_text_lines(spark, folder))


def shift_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Order numbers SO<n> rewritten as SO<n + 1000k> with each row's ordinal."""
    from orderflow.operators import amplify

    return amplify.shift_order_numbers(amplify.add_ordinal(_text_lines(spark, folder)))


def rewrite_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The day in each date text replaced by the row's ordinal (literal mode)."""
    from orderflow.operators import amplify

    return amplify.rewrite_dates(amplify.add_ordinal(_text_lines(spark, folder)), "literal")


def rewrite_dates_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Each date moved forward by the ordinal modulo 365 days (shift mode)."""
    from orderflow.operators import amplify

    return amplify.rewrite_dates(amplify.add_ordinal(_text_lines(spark, folder)), "shift")


def raise_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Unit prices raised by 500 times the row's ordinal."""
    from orderflow.operators import amplify

    return amplify.raise_unit_price(amplify.add_ordinal(_text_lines(spark, folder)))


def replicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every order-file row emitted three times in one pass."""
    from orderflow.operators import amplify

    return amplify.replicate_rows(_text_lines(spark, folder))


def amplify_order_file(spark: SparkSession, folder: str) -> DataFrame:
    """Amplify the order lines threefold and write them as a CSV folder with the input header."""
    from orderflow.operators import amplify
    from orderflow.sinks import write_csv

    # The ordinals are stored inside ``amplify``; what follows is a narrow rewrite,
    # so the CSV is written straight from it and the result re-derives it.
    out = amplify.amplify(_text_lines(spark, folder))
    write_csv(out, scratch_path(spark, "amplify_order_file"))
    return out


def amplify_distinct_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Threefold amplification with a running counter and shifted dates; also written as CSV."""
    from orderflow.operators import amplify
    from orderflow.sinks import write_csv

    # As above, only the ordinals are stored besides the CSV.
    out = amplify.amplify(_text_lines(spark, folder), mode="shift", distinct_copies=True, keep_ordinal=True)
    write_csv(out.drop("k"), scratch_path(spark, "amplify_distinct_copies"))
    return out


def amplify_to_target_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated threefold amplification until the requested row count; each pass stored."""
    from orderflow.operators import amplify

    out, _passes = amplify.amplify_to_target_rows(_text_lines(spark, folder))
    return out


def top_products_amplified(spark: SparkSession, folder: str) -> DataFrame:
    """The three layers and the top-products report over the threefold amplified order file."""
    from orderflow.operators import amplify

    amplified = amplify.as_text(amplify.amplify(_text_lines(spark, folder)))
    return reports.top_products(curate.curated_layer(cleanse.cleansed_layer(raw.raw_layer(amplified))))


# --------------------------------------------------------------------------- data quality


def quarantine_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with unreadable values; they are written to a quarantine table, the rest to the raw layer."""
    from orderflow.operators import quality
    from orderflow.plans.layers import run_raw_layer

    bad, good = quality.split_bad_values(stage(quality.mark_bad_values(order_lines(spark, folder)), "marked"))
    targets = run_targets(spark, "quarantine_bad_values")
    database = targets.raw_table.split(".")[0]
    bad = bad.select(*quality.ORDER_COLUMNS, "file_name", "failed_columns")
    bad.write.mode("overwrite").saveAsTable(f"{database}.quarantined_order_lines")
    run_raw_layer(good, targets)
    return spark.table(f"{database}.quarantined_order_lines")


def duplicate_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines occurring more than once, with copies and distinct files."""
    from orderflow.operators import quality

    return quality.duplicate_lines_report(order_lines(spark, folder))


def product_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Product spellings differing only in case or white space."""
    from orderflow.operators import quality

    return quality.product_name_variants(order_lines(spark, folder))


def order_number_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Order numbers written in several ways (padding, case, spaces)."""
    from orderflow.operators import quality

    return quality.order_number_collisions(order_lines(spark, folder))


def invalid_dates_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, date fields present but unreadable."""
    from orderflow.operators import quality

    return quality.invalid_dates_by_file(order_lines(spark, folder))


def late_arriving_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, lines whose order month is two or more months before arrival."""
    from orderflow.operators import quality

    return quality.late_arriving_rows(order_lines(spark, folder))


def quantity_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per kind of quantity problem."""
    from orderflow.operators import quality

    return quality.quantity_anomalies(order_lines(spark, folder))


# --------------------------------------------------------------------------- estimates and samples


def approx_distinct_products_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products and orders per region (HLL sketches)."""
    from orderflow.operators import approx

    return approx.approx_distinct_products_by_region(curated_rows(spark, folder))


def approx_distinct_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lines and estimated distinct orders per order month."""
    from orderflow.operators import approx

    return approx.approx_distinct_orders_by_month(curated_rows(spark, folder))


def approx_unit_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile unit price per category."""
    from orderflow.operators import approx

    return approx.approx_unit_price_quantiles(cleansed_rows(spark, folder))


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least 1% of all lines, with their line counts."""
    from orderflow.operators import approx

    return approx.approx_heavy_hitter_products(order_lines(spark, folder))


def sample_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% sample of the raw layer, drawn from a stored copy so ids stay fixed."""
    from orderflow.operators import approx

    return approx.sample_rows(stage(raw_rows(spark, folder), "raw_rows"), 0.01, seed=42)


# --------------------------------------------------------------------------- order files and messages


def parse_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the exported order files; quarantine malformed lines and store the parsed rows as raw input."""
    from orderflow.operators import files

    parsed, quarantine = files.parse_order_files(stage(files.bind_lines(order_file_lines(spark, folder)), "bound_lines"))
    root = scratch_path(spark, "parse_order_files")
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    parsed.write.mode("overwrite").parquet(f"{root}/parsed")
    return spark.read.parquet(f"{root}/parsed")


def order_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file, its order lines against the rows loaded from it: matched, lost and added ones."""
    from orderflow.operators import files, reload

    return reload.reconcile_files(files.bind_lines(read_table(spark, folder, "export_file_lines")), order_lines(spark, folder))


def reload_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the rows of files that were sent again in the stored raw table; malformed lines are quarantined.

    The raw table is stored from the rows loaded so far, then only the files sent again are replaced in it.
    """
    from orderflow.operators import files, reload
    from orderflow.sinks import replace_parts

    root = scratch_path(spark, "reload_export_files")
    lines, quarantine = files.parse_order_files(stage(files.bind_lines(read_table(spark, folder, "export_file_lines")), "bound_lines"))
    quarantine.select("file_name", "line_no", "value").write.mode("overwrite").parquet(f"{root}/quarantine")
    for rows in (order_lines(spark, folder), lines):
        replace_parts(reload.typed_rows(rows), f"{root}/raw", "file_name")
    return spark.read.parquet(f"{root}/raw").drop("file_name_digest")


def file_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per exported file: lines, header width, data, blank, malformed and repeated lines."""
    from orderflow.operators import files

    return files.file_line_stats(order_file_lines(spark, folder))


def decode_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded order-line messages; undecodable ones are written to a quarantine folder."""
    from orderflow.operators import messages

    tagged = stage(messages.tag_messages(order_messages(spark, folder)), "tagged_messages")
    decoded, quarantine = messages.decode_messages(tagged)
    quarantine.write.mode("overwrite").parquet(scratch_path(spark, "message_quarantine"))
    return decoded


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages more than an hour behind earlier messages of their partition."""
    from orderflow.operators import messages

    return messages.late_message_report(order_messages(spark, folder))


def table_stream(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    """Stream the Parquet table ``name`` of ``folder``, stored as one file or as a folder of files.

    ``options`` of the file source may bound the micro-batches.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # As a pattern, the path may name a single file, which a stream otherwise refuses.
    return spark.readStream.schema(schema).options(maxFileAge="36500d", **options).parquet(f"{path[:-1]}[t]")


def publish_files(spark: SparkSession, folder: str, root: str) -> str:
    """Publish every order-file line under ``root``, with headers that name it; returns the topic's path.

    The topic is a folder of JSON files; with a broker the same call takes ``format="kafka"`` and the broker
    options.  Its checkpoint lets a stopped run go on after the last finished batch.
    """
    from orderflow.operators import messages
    from orderflow.sinks import publish_messages

    lines = messages.with_line_headers(table_stream(spark, folder, "order_file_lines"))
    encoded = messages.encode_messages(lines, sep="\t")
    publish_messages(encoded, {"path": f"{root}/topic"}, format="json", checkpoint=f"{root}/published").awaitTermination()
    return f"{root}/topic"


def publish_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every order-file line as an unkeyed JSON-array message; returns the messages with their lines' coordinates."""
    from orderflow.operators import messages

    topic = publish_files(spark, folder, scratch_path(spark, "publish_order_lines"))
    delivered = spark.read.schema(messages.MESSAGE_SCHEMA).json(topic)
    return messages.decode_lines(delivered).transform(messages.encode_messages)


def receive_files(spark: SparkSession, topic: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Order files restored from the messages of ``topic``: (typed good lines, quarantined lines).

    The stream only appends lines as they arrive and keeps no state.  Repeats go, and headers meet their lines,
    when the stored lines are read, so neither the order of messages nor a restart matters.
    """
    from orderflow.operators import files, messages, raw

    arriving = messages.decode_lines(spark.readStream.schema(messages.MESSAGE_SCHEMA).json(topic))
    writer = arriving.writeStream.format("parquet").option("path", f"{root}/lines").option("checkpointLocation", f"{root}/received")
    writer.trigger(availableNow=True).start().awaitTermination()
    lines = messages.delivered_once(spark.read.schema(arriving.schema).parquet(f"{root}/lines"))
    good, quarantine = files.parse_order_files(stage(files.bind_lines(lines), "bound_lines"))
    return raw.conform_types(good), quarantine


def order_files_through_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The order files' good lines, typed, after a way through the topic; malformed lines go to a quarantine folder."""
    root = scratch_path(spark, "order_files_through_topic")
    rows, quarantine = receive_files(spark, publish_files(spark, folder, root), root)
    quarantine.select("file_name", "line_no", "value").write.mode("overwrite").parquet(f"{root}/quarantine")
    return rows


def export_targets(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], dict]:
    """Run the pipeline, then read the five stored datasets back from their CSV folders."""
    from orderflow.plans.warehouse import read_stored_datasets

    targets = run_targets(spark, "warehouse_export")
    run_pipeline(order_lines(spark, folder), targets)
    return read_stored_datasets(spark, targets), {"path": f"{scratch_path(spark, 'warehouse')}"}


def warehouse_export(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the five stored datasets into warehouse tables (Parquet folders standing in for a JDBC warehouse)."""
    from orderflow.plans.warehouse import export_layers

    frames, options = export_targets(spark, folder)
    return export_layers(frames, options, format="parquet")


def stored_dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the five stored datasets, as read back from their folders."""
    from orderflow.plans.warehouse import profile_datasets

    return profile_datasets(export_targets(spark, folder)[0])


def sales_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The curated rows stored as sales facts with three dimensions, and looked up from them again."""
    from orderflow.plans.warehouse import export_star_schema

    return export_star_schema(curated_rows(spark, folder).drop("id"), {"path": scratch_path(spark, "star_schema")}, format="parquet")


# --------------------------------------------------------------------------- repaired layers


def daily_shipping_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar day, how many order lines waited for shipment and how many of them were overdue."""
    return reports.daily_shipping_backlog(raw_rows(spark, folder))


def recover_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with missing values recovered from other values; the cleansed layer is stored from them."""
    from orderflow.operators.recover import recover_missing

    recovered = stage(recover_missing(raw_rows(spark, folder)), "recovered")
    stage(cleanse.cleansed_layer(raw.add_row_id(recovered.drop("recovered"))), "cleansed_layer")
    return recovered


def conformed_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows with one spelling for each value; the layer and both top-ten reports over it are stored."""
    from orderflow.operators.conform import conform_spellings

    conformed = stage(conform_spellings(curated_rows(spark, folder).drop("id")), "conformed_layer")
    for report in (reports.top_products, reports.top_product_categories):
        stage(report(conformed), f"conformed_{report.__name__}")
    return conformed


# --------------------------------------------------------------------------- models


def product_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Products grouped into segments of similar sales profile (k-means)."""
    from orderflow.models.segments import product_segments as segments

    return segments(curated_rows(spark, folder))


def monthly_net_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next three months' net sales per region from the recent trend."""
    from orderflow.models.forecast import monthly_net_sales_forecast as forecast

    return forecast(curated_rows(spark, folder))


def missing_quantity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted quantities for lines whose quantity is missing, from a trained model."""
    from orderflow.models.quantity import missing_quantity_model as model

    return model(stage(raw_rows(spark, folder), "raw_rows"))


# --------------------------------------------------------------------------- corrected deduplication


def cleansed_layer_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed layer with real duplicates removed: rows equal in the 17 columns are kept once (id ignored)."""
    return cleanse.cleansed_layer(raw_rows(spark, folder), dedup_ignore=["id"])


def top_products_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Top products by net sales over the deduplicated cleansed layer."""
    return reports.top_products(curate.curated_layer(cleansed_layer_dedup(spark, folder)))
