"""Named jobs: each reads the collected tables under ``data_dir`` and returns
its result as a DataFrame.

Every job takes ``(spark, data_dir)``; tables are read as
``<data_dir>/<table>.parquet``. Jobs that also write (decoded tables, walks,
models) add a version to the output folder, see
:func:`repolens.session.output_folder`, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators import centrality, fields, graph, prune, sketches
from repolens.operators import walk as wk
from repolens.operators.flatten import document_roots, expand, flatten
from repolens.plans import activity, api_schema, feature_table, indicators, models, phases, snapshot, survival, upkeep
from repolens.plans import contributors as contrib
from repolens.plans import deployments as deploy
from repolens.plans import events as ev
from repolens.plans import languages as lang
from repolens.plans import root
from repolens.plans import tags as tg
from repolens.plans.collect import collect_repo_health as run_collection
from repolens.session import error_table, input_version, output_folder, run_folder, stable_folder, store, store_once
from repolens.sources import crawl, decode, frontier, http, recrawl
from repolens.sources import responses as rs
from repolens.sources.sinks import read_csv, write_csv, write_table
from repolens.sources.tables import read_table
from repolens.streaming import events as stream_events
from repolens.streaming import io as stream_io
from repolens.streaming import responses as stream_responses
from repolens.streaming import sessions

# Reference instant for every elapsed-time feature of the collected tables.
AS_OF = "2026-07-01T00:00:00Z"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- features

def contributor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributor concentration per repository."""
    return contrib.contributor_features(_t(spark, data_dir, "contributors"))


def bot_contribution_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot and anonymous shares of each repository's contributions."""
    return contrib.bot_contribution_share(_t(spark, data_dir, "contributors"))


def key_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, how few people made half of all contributions."""
    return contrib.key_people(_t(spark, data_dir, "contributors"))


def language_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository language with its role and kind."""
    return lang.attach_language_groups(_t(spark, data_dir, "repo_languages"),
                                       _t(spark, data_dir, "language_groups"))


def language_mix_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading shares, entropy, minor share and single-language flag."""
    return lang.language_mix_features(_t(spark, data_dir, "repo_languages"))


def language_group_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infrastructure, markup and compiled shares per repository."""
    return lang.language_group_ratios(_t(spark, data_dir, "repo_languages"),
                                      _t(spark, data_dir, "language_groups"))


def tag_release_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag count and stable, prerelease and semver shares."""
    return tg.tag_release_ratios(_t(spark, data_dir, "tags"))


def tag_latest_and_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-tag flags and version-line counts."""
    return tg.tag_latest_and_versions(_t(spark, data_dir, "tags"))


def event_type_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count, type shares and presence flags."""
    return ev.event_type_ratios(_t(spark, data_dir, "repo_events"))


def event_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type count, dominant type and share, type entropy."""
    return ev.event_dominance(_t(spark, data_dir, "repo_events"))


def event_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds per event and events per day."""
    return ev.event_density(_t(spark, data_dir, "repo_events"))


def deployment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployment count, refs, version-like share and recency."""
    return deploy.deployment_features(_t(spark, data_dir, "deployments"), AS_OF)


def popularity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars, watchers and watchers per star."""
    return root.popularity_features(_t(spark, data_dir, "repos"))


def root_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root counts, flags, times and elapsed days."""
    return root.root_features(_t(spark, data_dir, "repos"), AS_OF)


# ------------------------------------------------------- crawl and responses

def _scan_and_responses(spark: SparkSession, data_dir: str):
    scan = rs.repo_scan(_t(spark, data_dir, "crawl_requests"))
    eff = rs.effective_responses(_t(spark, data_dir, "api_responses"))
    return scan, eff


def _scan_and_root_responses(spark: SparkSession, data_dir: str):
    """As above with the responses at root URLs only: other bodies are left
    out before any shuffle."""
    scan = rs.repo_scan(_t(spark, data_dir, "crawl_requests"))
    wanted = scan.select(F.col("root_url").alias("url")).distinct()
    return scan, rs.effective_responses(_t(spark, data_dir, "api_responses").join(wanted, "url", "left_semi"))


def _scan_and_outcomes(spark: SparkSession, data_dir: str):
    """As above with outcomes only, without bodies."""
    return rs.repo_scan(_t(spark, data_dir, "crawl_requests")), rs.response_outcomes(_t(spark, data_dir, "api_responses"))


def _roots(spark: SparkSession, data_dir: str, scanned=None) -> DataFrame:
    scan, eff = scanned or _scan_and_root_responses(spark, data_dir)
    return rs.root_documents(scan, eff)


def _selected(spark: SparkSession, data_dir: str, scanned=None) -> DataFrame:
    return fields.selected_entries(_roots(spark, data_dir, scanned))


def repo_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One root API URL per requested repository."""
    return rs.repo_scan(_t(spark, data_dir, "crawl_requests"))


def fetch_repo_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every requested repository's root fetch, replayed from
    stored responses."""
    return rs.fetch_repo_roots(*_scan_and_outcomes(spark, data_dir))


def fetch_endpoint_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of the seven followed lists of each fetched repository."""
    return rs.fetch_endpoint_lists(*_scan_and_outcomes(spark, data_dir))


def endpoint_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per followed list, how often its fetch failed across repositories."""
    return rs.endpoint_failure_rates(rs.fetch_endpoint_lists(*_scan_and_outcomes(spark, data_dir)))


def select_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested top-level root keys, in request order, typed."""
    return fields.select_keys(_selected(spark, data_dir))


def select_nested_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven nested owner, licence and organization fields."""
    return fields.select_nested_keys(_roots(spark, data_dir))


def non_url_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected entries that are not strings containing 'http'."""
    return fields.non_url_fields(_selected(spark, data_dir))


def url_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected entries that are strings containing 'http'."""
    return fields.url_fields(_selected(spark, data_dir))


def merge_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected entries, non-URL first, numbered per repository."""
    return fields.merge_fields(_selected(spark, data_dir)).select(
        "repo_id", "position", "key", "is_url", "value")


def field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL and non-URL entry counts per repository."""
    return fields.field_counts(_selected(spark, data_dir))


def is_api_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected entries marked when they start with the API root."""
    return fields.mark_api_urls(_selected(spark, data_dir))


def is_template_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected entries marked when they hold both braces."""
    return fields.mark_template_urls(_selected(spark, data_dir))


def describe_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected entries with JSON type and 120-character preview."""
    return fields.describe_values(_selected(spark, data_dir))


def drop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected entries minus the fifteen link, template and id paths."""
    return fields.drop_paths(_selected(spark, data_dir))


def flatten_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object key of each root document at any depth, arrays not entered."""
    nodes = flatten(_roots(spark, data_dir), ["repo_id"], max_depth=None, enter_arrays=False,
                    type_col="body_type")
    return nodes.select("repo_id", "ord", "path", "key", F.col("y").alias("dtype"), "depth")


def flatten_to_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root documents through objects and arrays down to depth one."""
    nodes = flatten(_roots(spark, data_dir), ["repo_id"], max_depth=1, enter_arrays=True,
                    type_col="body_type")
    return nodes.select("repo_id", "ord", "path", "key", F.col("y").alias("dtype"), "depth")


def flatten_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level elements of every valid list response."""
    eff = rs.effective_responses(_t(spark, data_dir, "api_responses")).filter(F.col("valid"))
    roots = document_roots(eff.filter(F.col("body_type") == "list"), ["url", "page"],
                           type_col="body_type")
    kids = expand(roots, ["url", "page"])
    return kids.select("url", "page", F.element_at("ord", 1).alias("idx"), "path",
                       F.col("y").alias("dtype"))


def _write(spark: SparkSession, job: str, df: DataFrame, name: str) -> DataFrame:
    return write_table(df, f"{output_folder(spark, job)}/{name}")


def _decoded(spark: SparkSession, data_dir: str, fn, job: str, table: str) -> DataFrame:
    scan, eff = _scan_and_responses(spark, data_dir)
    return _write(spark, job, fn(scan, eff), table)


def decode_contributor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributor list pages decoded and written as the contributors table."""
    return _decoded(spark, data_dir, decode.decode_contributor_pages,
                    "decode_contributor_pages", "contributors")


def decode_tag_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag list pages decoded and written as the tag table."""
    return _decoded(spark, data_dir, decode.decode_tag_pages, "decode_tag_pages", "tags")


def decode_event_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event list pages decoded and written as an event table."""
    return _decoded(spark, data_dir, decode.decode_event_pages, "decode_event_pages", "events")


def decode_deployment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployment list pages decoded and written as a deployment table."""
    return _decoded(spark, data_dir, decode.decode_deployment_pages,
                    "decode_deployment_pages", "deployments")


def decode_language_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language maps decoded and written as the language table."""
    return _decoded(spark, data_dir, decode.decode_language_maps,
                    "decode_language_maps", "languages")


def decode_repo_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root documents decoded into typed repository records, written."""
    return _write(spark, "decode_repo_roots", decode.decode_repo_roots(_roots(spark, data_dir)), "repos")


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable responses written to a clean table; unusable ones to a
    quarantine with a reason. Returns the quarantine."""
    folder = output_folder(spark, "validate_responses")
    classified = rs.classify_responses(_t(spark, data_dir, "api_responses"))
    _, held = rs.write_validated(classified, f"{folder}/responses")
    return held


# ------------------------------------------------------------------ walks

def _walk(spark: SparkSession, data_dir: str, max_depth: int = 1, store: str | None = None) -> wk.Walk:
    """The walk with every level stored once, so that its rows, errors and
    next levels start from files."""
    store = store or run_folder(spark, "walk")
    scanned = _scan_and_responses(spark, data_dir)
    level0 = wk.record_level0(fields.merge_fields(_selected(spark, data_dir, scanned)))
    return wk.walk(level0, scanned[1], max_depth=max_depth, store=store)


def link_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each selected root record that a depth-one walk follows."""
    return wk.root_links(_selected(spark, data_dir))


def dedup_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct followable link in the root documents, once."""
    nodes = flatten(_roots(spark, data_dir), ["repo_id"], max_depth=None, enter_arrays=True,
                    type_col="body_type")
    return wk.dedup_links(nodes)


def expand_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success markers of followed root links, with body type and size."""
    scanned = _scan_and_responses(spark, data_dir)
    return wk.expand_links(wk.root_links(_selected(spark, data_dir, scanned)), scanned[1])


def _link_errors(spark: SparkSession, data_dir: str, http: bool, job: str) -> DataFrame:
    """Errors of one kind, added with their failed marker rows to the shared
    error tables under a part that names job and input, so that a rerun over
    the same input adds nothing."""
    scan, outcomes = _scan_and_outcomes(spark, data_dir)
    errs = wk.link_errors(wk.stored_root_links(_t(spark, data_dir, "api_responses"), scan), outcomes)
    is_http = F.col("error_type") == "HTTPError"
    errs = errs.filter(is_http if http else ~is_http)
    version = input_version(spark, *[f"{data_dir}/{t}.parquet" for t in ("crawl_requests", "api_responses")])
    written = store_once(errs, f"{error_table(spark)}/errors/source={job}/input={version}")
    store_once(wk.failed_markers(written), f"{error_table(spark)}/markers/source={job}/input={version}")
    return written.select(*wk.ERROR_COLUMNS)


def http_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch errors of followed links whose response has an HTTP error status."""
    return _link_errors(spark, data_dir, True, "http_errors")


def other_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch errors of followed links with no response or an undecodable body."""
    return _link_errors(spark, data_dir, False, "other_errors")


def _walked(spark: SparkSession, data_dir: str, max_depth: int, job: str) -> DataFrame:
    """Path rows and fetch errors of a walk, written side by side."""
    w, folder = _walk(spark, data_dir, max_depth), output_folder(spark, job)
    write_table(w.errors, f"{folder}/errors")
    return write_table(w.rows, f"{folder}/rows")


def walk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path rows of each repository's record walked to depth one."""
    return _walked(spark, data_dir, 1, "walk_documents")


def walk_documents_depth2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path rows of each repository's record walked to depth two."""
    return _walked(spark, data_dir, 2, "walk_documents_depth2")


def walk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: walk rows and errors before and after the path filter."""
    w = _walk(spark, data_dir, 1)
    return prune.walk_summary(w.rows, w.errors)


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five walk rows of each repository."""
    return prune.head_rows(_walk(spark, data_dir, 1).rows)


def classify_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk rows labelled keep, aggregate or drop."""
    return prune.classify_paths(_walk(spark, data_dir, 1).rows)


def strip_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk rows without identifiers, actors, download links or user lists."""
    return prune.strip_identifiers(prune.classify_paths(_walk(spark, data_dir, 1).rows))


def drop_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk rows labelled keep: root features only."""
    return prune.drop_endpoints(prune.classify_paths(_walk(spark, data_dir, 1).rows))


def save_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk rows and fetch errors written as two CSV outputs; returns the
    rows read back."""
    w = _walk(spark, data_dir, 1)
    folder = output_folder(spark, "save_walk")
    rows = w.rows.withColumn("ord", F.to_json("ord"))
    write_csv(rows, f"{folder}/rows")
    write_csv(w.errors, f"{folder}/errors")
    back = read_csv(spark, f"{folder}/rows",
                    "repo_id bigint, ord string, path string, key string, dtype string, "
                    "example_value string, is_api_url boolean, is_template_url boolean, fetch_status string, "
                    "error_message string, depth int")
    return back.withColumn("ord", F.from_json("ord", "array<int>"))


def checkpoint_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-one walk that writes every finished level durably; a rerun over
    the same inputs resumes after the last finished level."""
    version = input_version(spark, *[f"{data_dir}/{t}.parquet" for t in ("crawl_requests", "api_responses")])
    store = stable_folder(spark, "checkpoint_walk", data_dir, version)
    return _walk(spark, data_dir, 1, store=store).rows


def export_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving the path filter written as CSV with their pre-filter
    index; returns the export read back."""
    rows = prune.drop_paths(prune.with_row_index(_walk(spark, data_dir, 1).rows))
    out = rows.select("repo_id", "row_index", "path", "key", "dtype", "example_value",
                      "is_api_url", "is_template_url", "fetch_status", "error_message", "depth")
    folder = output_folder(spark, "export_pruned")
    write_csv(out, folder)
    return read_csv(spark, folder,
                    "repo_id bigint, row_index bigint, path string, key string, dtype string, "
                    "example_value string, is_api_url boolean, is_template_url boolean, fetch_status string, "
                    "error_message string, depth int")


# ----------------------------------------------- snapshots, activity, graphs

def dedup_repo_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per repository, written with every column."""
    full = _write(spark, "dedup_repo_snapshot", snapshot.dedup_repo_snapshot(_t(spark, data_dir, "repos")),
                  "repos")
    return full.select("repo_id", "full_name", "stargazers_count", "archived", "updated_at",
                       "fetched_at", "n_reads")


def dedup_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with one row per event id, written."""
    return _write(spark, "dedup_event_log", snapshot.dedup_event_log(_t(spark, data_dir, "repo_events")),
                  "events")


def refresh_repo_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled root documents merged into the snapshot, newer read winning."""
    merged = snapshot.refresh_repo_snapshot(_t(spark, data_dir, "repos"), _roots(spark, data_dir))
    return _write(spark, "refresh_repo_snapshot", merged, "repos")


def upsert_contributor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored contributor lists replaced by newer crawled lists, written."""
    scan, eff = _scan_and_responses(spark, data_dir)
    crawled = decode.decode_contributor_pages(scan, eff)
    ok = decode.successful_roots(scan, eff).select(
        "repo_id", F.concat("root_url", F.lit("/contributors")).alias("url"))
    page1 = eff.filter((F.col("page") == 1) & F.col("valid")).select(
        "url", F.col("fetched_at").alias("crawl_time"))
    times = ok.join(page1, "url").select("repo_id", "crawl_time")
    merged = snapshot.upsert_contributor_lists(_t(spark, data_dir, "contributors"), crawled, times)
    return _write(spark, "upsert_contributor_lists", merged, "contributors")


def daily_event_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct actors and pushes per repository and UTC day."""
    return activity.daily_event_activity(_t(spark, data_dir, "repo_events"))


def contributor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories and total contributions per contributor account."""
    return activity.contributor_reach(_t(spark, data_dir, "contributors"))


def language_ecosystem_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories, stars and archived share per primary language."""
    return activity.language_ecosystem_summary(_t(spark, data_dir, "repo_languages"),
                                               _t(spark, data_dir, "repos"))


def shared_contributor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository pairs sharing at least two human contributor accounts."""
    return graph.shared_contributor_pairs(_t(spark, data_dir, "contributors"))


def contributor_repo_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories grouped into components by shared human accounts."""
    return graph.contributor_repo_components(_t(spark, data_dir, "contributors"))


# ----------------------------------------------------------- approximations

def approx_distinct_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct contributor and bot accounts."""
    return sketches.approx_distinct_contributors(_t(spark, data_dir, "contributors"))


def approx_distinct_event_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct actors per repository."""
    return sketches.approx_distinct_event_actors(_t(spark, data_dir, "repo_events"))


def approx_contribution_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median contribution count per repository."""
    return sketches.approx_contribution_median(_t(spark, data_dir, "contributors"))


def approx_star_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate star-count quantiles over the snapshot."""
    return sketches.approx_star_quantiles(_t(spark, data_dir, "repos"))


def approx_top_event_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors behind more than 0.5% of all events."""
    return sketches.approx_top_event_actors(_t(spark, data_dir, "repo_events"))


# ------------------------------------------------------ feature table, crawl

def repo_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per repository: root features and all 46 family features."""
    tables = [_t(spark, data_dir, n) for n in
              ("repos", "contributors", "repo_languages", "tags", "repo_events", "deployments",
               "language_groups")]
    return feature_table.repo_feature_table(*tables, AS_OF)


def collect_repo_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl requests and stored responses to a written health table, fetch
    errors and quarantine; returns the health table."""
    out = output_folder(spark, "collect_repo_health")
    return run_collection(_t(spark, data_dir, "crawl_requests"), _t(spark, data_dir, "api_responses"),
               _t(spark, data_dir, "language_groups"), AS_OF, out).health


# ---------------------------------------------------------------- streaming

def _stream_folder(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    """State and output of a stream. A table folder grows and keeps its
    stream; a single file that was replaced is a new stream."""
    grows = stream_io.is_table_folder(spark, data_dir, table)
    return stable_folder(spark, job, data_dir, "" if grows else input_version(spark, f"{data_dir}/{table}.parquet"))


def _stream_upserts(spark: SparkSession, data_dir: str, job: str, table: str, build,
                    keys: list[str], schema: str) -> DataFrame:
    base = _stream_folder(spark, job, data_dir, table)
    stream_io.run_upserts(build(stream_io.stream_table(spark, data_dir, table)), f"{base}/out", f"{base}/checkpoint")
    return stream_io.current_upserts(spark, f"{base}/out", keys, schema)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event written once as the log streams in; rerunning resumes from
    the saved stream position."""
    base = _stream_folder(spark, "stream_event_dedup", data_dir, "repo_events")
    src = stream_io.stream_table(spark, data_dir, "repo_events")
    stream_io.run_append(stream_events.dedup_events(src), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per repository, type and hour of occurrence: windows are written
    once, when final, and those still open are read from the stream's state."""
    base = _stream_folder(spark, "stream_hourly_event_counts", data_dir, "repo_events")
    src = stream_io.stream_table(spark, data_dir, "repo_events")
    stream_io.run_append(stream_events.hourly_event_counts(src), f"{base}/out", f"{base}/checkpoint")
    final = spark.read.schema(stream_events.HOURLY_SCHEMA).parquet(f"{base}/out")
    return final.unionByName(stream_events.open_windows(spark, f"{base}/checkpoint"))


def stream_quiet_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for each silence of 30 days, from the stream."""
    base = _stream_folder(spark, "stream_quiet_alerts", data_dir, "repo_events")
    src = stream_io.stream_table(spark, data_dir, "repo_events")
    stream_io.run_append(sessions.quiet_alerts(src), f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(sessions.ALERTS_SCHEMA).parquet(f"{base}/out")


def stream_activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of activity: final ones as written by the stream, open ones from
    its state."""
    base = _stream_folder(spark, "stream_activity_bursts", data_dir, "repo_events")
    src = stream_io.stream_table(spark, data_dir, "repo_events")
    stream_io.run_append(sessions.activity_bursts(src), f"{base}/out", f"{base}/checkpoint")
    final = spark.read.schema(sessions.BURSTS_SCHEMA).parquet(f"{base}/out")
    return final.unionByName(sessions.open_bursts(spark, f"{base}/checkpoint"))


def stream_repo_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-repository event totals, from the stream."""
    return _stream_upserts(spark, data_dir, "stream_repo_event_counts", "repo_events",
                           stream_events.repo_event_counts, ["repo_id"],
                           "repo_id bigint, n_events bigint, n_types bigint, "
                           "last_created_at timestamp, last_received_at timestamp")


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late events per UTC day of arrival, from the stream."""
    return _stream_upserts(spark, data_dir, "stream_late_arrivals", "repo_events",
                           stream_events.late_arrivals, ["day"],
                           "day date, n_events bigint, n_late bigint, max_delay_seconds bigint")


def stream_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch outcomes per hour of fetching, from the response stream."""
    return _stream_upserts(spark, data_dir, "stream_fetch_outcomes", "api_responses",
                           stream_responses.fetch_outcomes, ["hour"],
                           "hour timestamp, n_rows bigint, n_ok bigint, n_http_error bigint, "
                           "n_no_response bigint")


# ------------------------------------------------------- models and fetching

def archived_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on four repositories in five, save the model, score the rest."""
    folder = output_folder(spark, "archived_risk_model")
    return models.archived_risk_model(repo_feature_table(spark, data_dir), f"{folder}/model",
                                      f"{folder}/scores")


def repo_health_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories clustered by standardized health features."""
    folder = output_folder(spark, "repo_health_clusters")
    return models.repo_health_clusters(repo_feature_table(spark, data_dir), f"{folder}/model",
                                       f"{folder}/clusters")


def fetch_urls(spark: SparkSession, data_dir: str, **fetching) -> DataFrame:
    """Crawl the requested repositories over HTTP into a responses table;
    failures are rows. ``fetching`` may name a transport, token and pauses."""
    return crawl.crawl(_t(spark, data_dir, "crawl_requests"), output_folder(spark, "fetch_urls"), **fetching)


def crawl_repo_health(spark: SparkSession, data_dir: str, **fetching) -> DataFrame:
    """From the names of repositories to their written health table, live."""
    return run_collection(_t(spark, data_dir, "crawl_requests"), fetch_urls(spark, data_dir, **fetching),
                          _t(spark, data_dir, "language_groups"), AS_OF,
                          output_folder(spark, "crawl_repo_health")).health


def replay_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The responses table of a crawl, answered from stored responses: every
    requested root URL and its seven lists."""
    scan, eff = _scan_and_responses(spark, data_dir)
    lists = scan.select("root_url", F.explode(F.array(*[F.lit(e) for e in rs.ENDPOINTS])).alias("endpoint"))
    urls = scan.select(F.col("root_url").alias("url")).unionByName(
        lists.select(F.concat("root_url", F.lit("/"), "endpoint").alias("url")))
    return http.fetch_replay(urls, eff)


def live_walk(spark: SparkSession, data_dir: str, **fetching) -> DataFrame:
    """URLs that a link-following crawl of the requested repositories meets,
    with the round and outcome of each. Stored responses answer the requests,
    or the API itself if ``fetching`` names a transport, token or pauses.

    The crawl is kept for these inputs and request parameters; a rerun goes on
    where it stopped."""
    version = input_version(spark, *[f"{data_dir}/{t}.parquet" for t in ("crawl_requests", "api_responses")])
    if fetching:
        asked = [f"{name}={value}" for name, value in sorted((fetching.get("parameters") or {}).items())]
        folder = stable_folder(spark, "live_walk", data_dir, version, "live", *asked)
        return frontier.live_walk(_t(spark, data_dir, "crawl_requests"), lambda urls: http.fetch_live(urls, **fetching), folder,
                                  batch_urls=1_000)[0]
    folder = stable_folder(spark, "live_walk", data_dir, version)
    return frontier.live_walk(_t(spark, data_dir, "crawl_requests"), frontier.stored_answers(_t(spark, data_dir, "api_responses")), folder)[0]


def polite_recrawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """How four checks of every requested root document and list go when
    unchanged bodies are kept and refused requests wait. The stored responses
    of a URL answer its requests one after the other."""
    scan = rs.repo_scan(_t(spark, data_dir, "crawl_requests"))
    roots = scan.select(F.col("root_url").alias("url"))
    lists = rs.endpoint_urls(scan).select("url")
    ask = recrawl.answers_in_turn(_t(spark, data_dir, "api_responses"))
    return recrawl.recrawl(roots.unionByName(lists), ask, start=dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))


# ------------------------------------------------------- upkeep and comparison

def profile_api_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of each endpoint's documents with their types and frequency."""
    return api_schema.profile_api_schema(rs.effective_responses(_t(spark, data_dir, "api_responses")))


def health_indicator_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature separates archived repositories from others."""
    return indicators.indicator_strength(repo_feature_table(spark, data_dir))


def benchmark_against_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository's percentile per indicator among its language's."""
    return indicators.peer_percentiles(store(repo_feature_table(spark, data_dir), "features"), _t(spark, data_dir, "repo_languages"))


def repo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of every repository's record, written once for the same
    reads."""
    tables = ("repos", "crawl_requests", "api_responses")
    version = input_version(spark, *[f"{data_dir}/{t}.parquet" for t in tables])
    return store_once(upkeep.repo_history(*[_t(spark, data_dir, n) for n in tables]), stable_folder(spark, "repo_history", data_dir, version))


def plan_next_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records and lists that events have outdated."""
    return upkeep.plan_next_crawl(
        _t(spark, data_dir, "repo_events"), _t(spark, data_dir, "repos"), contributors=_t(spark, data_dir, "contributors"),
        languages=_t(spark, data_dir, "repo_languages"), tags=_t(spark, data_dir, "tags"))


def issue_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """How quickly opened issues and pull requests are closed."""
    return upkeep.issue_turnaround(_t(spark, data_dir, "repo_events"))


def star_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a repository got far more stars than usual."""
    return activity.star_surges(_t(spark, data_dir, "repo_events"))


def actor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's newcomers stay active."""
    return upkeep.actor_retention(_t(spark, data_dir, "repo_events"))


def issue_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each opened issue with its first answer by someone else."""
    return upkeep.issue_first_response(_t(spark, data_dir, "repo_events"))


def deployment_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deployment with the last push before it."""
    return deploy.deployment_lead_time(_t(spark, data_dir, "deployments"), _t(spark, data_dir, "repo_events"))


def release_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version tags ranked by version within their repository."""
    return tg.release_order(_t(spark, data_dir, "tags"))


def project_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival curves from creation to archiving, by type of owner."""
    return survival.project_survival(_t(spark, data_dir, "repos"))


def activity_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phases of steady activity of each repository."""
    return phases.activity_phases(_t(spark, data_dir, "repo_events"))


def central_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each repository is among people who work on several."""
    return centrality.central_repositories(_t(spark, data_dir, "contributors"))


def similar_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten repositories most like each one in all health indicators."""
    return indicators.similar_repositories(store(repo_feature_table(spark, data_dir), "features"))
