"""Named jobs: each takes ``(spark, tables_root)`` and returns a DataFrame.

``tables_root`` is the folder holding the input tables as
``<root>/<table>.parquet``.  Parameters use their documented defaults here;
call the operators directly to pass others.  Jobs that write (ingest,
maintenance, streams) put their output in a fresh folder below the session's
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from mirrorlens.operators import approx, audit, changes, config, forecast, history, metadata, snapshot, units, urls
from mirrorlens.plans import monthly, outputs, report, tables
from mirrorlens.session import scratch_path
from mirrorlens.sources import ingest
from mirrorlens.sources.schemas import COMMITS, LOG_LINES, WHEREIS
from mirrorlens.sources.tables import Tables
from mirrorlens.streaming import incremental

# Backup commits older than this instant make a dataset stale.
STALE_CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)
# Dataset whose units and listing the per-dataset unit jobs look at.
DEFAULT_TARGET = "000001"
# Access-status pattern of the listing job.
DEFAULT_ACCESS_PATTERN = "open"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ------------------------------------------------------------------ history


def commit_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last backup commit of every dataset and the number of backup commits (whole history)."""
    return history.commit_range(_t(spark, root).commits)


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    """Published versions (tags) of every dataset in creation order, and the latest one."""
    return history.published_versions(_t(spark, root).tags).select("dataset_id", "versions", "latest")


def nonlinear_history(spark: SparkSession, root: str) -> DataFrame:
    """Datasets whose backup history contains merge commits."""
    return history.nonlinear_history(_t(spark, root).commits)


def stale_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Datasets whose last backup commit is older than the staleness cutoff."""
    return history.stale_datasets(_t(spark, root).commits, STALE_CUTOFF)


def report_window(spark: SparkSession, root: str) -> DataFrame:
    """Effective start and end time of each dataset's report window."""
    t = _t(spark, root)
    return history.report_window(t.commits, t.tags)


def short_datetime_format(spark: SparkSession, root: str) -> DataFrame:
    """Compact display text of each commit's author time in its own offset."""
    from mirrorlens.functions.columns import short_datetime

    return _t(spark, root).commits.select(
        "committish", short_datetime("created", "tz_offset").alias("text")
    )


def config_occurrence_changes(spark: SparkSession, root: str) -> DataFrame:
    """Commits where the number of embargo markers in the dataset config changes."""
    return history.config_occurrence_changes(_t(spark, root).commits)


def embargo_history(spark: SparkSession, root: str) -> DataFrame:
    """When each dataset's config first and last declared an embargo, and its current status."""
    t = _t(spark, root)
    return history.embargo_history(t.commits, t.datasets)


def tag_commit_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Tags naming an unknown commit or created before the commit they name."""
    t = _t(spark, root)
    return history.tag_commit_consistency(t.tags, t.commits)


def tag_outside_backup(spark: SparkSession, root: str) -> DataFrame:
    """Published versions whose tagged commit is not a backup commit."""
    t = _t(spark, root)
    return history.tag_outside_backup(t.tags, t.commits)


def version_release_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Published versions per dataset per calendar month."""
    return history.version_release_cadence(_t(spark, root).tags)


# ---------------------------------------------------------------- snapshots


def normalize_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Raw manifest rows turned into files with size, key, subject and annexed flag."""
    return snapshot.normalize_manifest(_t(spark, root).manifest_raw)


def snapshot_delta(spark: SparkSession, root: str) -> DataFrame:
    """Keys and bytes added and removed between each dataset's first and last backup."""
    t = _t(spark, root)
    return snapshot.snapshot_delta(t.manifest_raw, t.commits)


def duplicate_delta(spark: SparkSession, root: str) -> DataFrame:
    """Change in excess copies of identical content between first and last backup."""
    t = _t(spark, root)
    return snapshot.duplicate_delta(t.manifest_raw, t.commits)


def subject_delta(spark: SparkSession, root: str) -> DataFrame:
    """Subjects added and removed between first and last backup."""
    t = _t(spark, root)
    return snapshot.subject_delta(t.manifest_raw, t.commits)


def since_latest_delta(spark: SparkSession, root: str) -> DataFrame:
    """Asset and duplicate changes from the latest published version to the last backup."""
    t = _t(spark, root)
    return snapshot.since_latest_delta(t.manifest_raw, t.commits, t.tags)


def consecutive_snapshot_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Keys and bytes added and removed between every two consecutive commits."""
    t = _t(spark, root)
    return snapshot.consecutive_snapshot_deltas(t.manifest_raw, t.commits)


def daily_archive_changes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and keys added and removed across the archive per UTC day."""
    t = _t(spark, root)
    return snapshot.daily_archive_changes(t.manifest_raw, t.commits)


def dataset_growth_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Files, distinct keys and bytes of every snapshot of every dataset."""
    t = _t(spark, root)
    return snapshot.dataset_growth_timeline(t.manifest_raw, t.commits)


def largest_datasets_topk(spark: SparkSession, root: str) -> DataFrame:
    """The datasets with the most bytes in their current snapshot."""
    t = _t(spark, root)
    return snapshot.largest_datasets_topk(t.manifest_raw, t.commits)


def largest_files_topk(spark: SparkSession, root: str) -> DataFrame:
    """The largest current files of the whole archive."""
    t = _t(spark, root)
    return snapshot.largest_files_topk(t.manifest_raw, t.commits)


def subject_counts_per_version(spark: SparkSession, root: str) -> DataFrame:
    """Subjects and files per subject in every snapshot."""
    return snapshot.subject_counts_per_version(_t(spark, root).manifest_raw)


def file_extension_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes per file suffix in each current snapshot."""
    t = _t(spark, root)
    return snapshot.file_extension_breakdown(t.manifest_raw, t.commits)


def key_size_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Content keys recorded with more than one size."""
    return snapshot.key_size_conflicts(_t(spark, root).manifest_raw)


def key_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """First and last commit referencing each content key, and whether it is still current."""
    t = _t(spark, root)
    return snapshot.key_lifetime(t.manifest_raw, t.commits)


def cross_dataset_shared_keys(spark: SparkSession, root: str) -> DataFrame:
    """Content keys used by more than one dataset."""
    return snapshot.cross_dataset_shared_keys(_t(spark, root).manifest_raw)


def annexed_size_report(spark: SparkSession, root: str) -> DataFrame:
    """Annexed bytes of each current snapshot with a grand total and human sizes."""
    t = _t(spark, root)
    return snapshot.annexed_size_report(t.manifest_raw, t.commits)


def human_size_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Decimal human-readable sizes of each dataset's added and removed bytes."""
    from mirrorlens.functions.columns import decimal_size

    d = snapshot_delta(spark, root)
    return d.select(
        "dataset_id",
        decimal_size("added_bytes").alias("added_text"),
        decimal_size("removed_bytes").alias("removed_text"),
    )


def version_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Files added, removed, changed and moved in every published version; writes the changelog."""
    t = _t(spark, root)
    return outputs.run_version_changelog(t.manifest_raw, t.tags, scratch_path(spark, "version_changelog"))


def file_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Spans of commits over which each file kept its content."""
    t = _t(spark, root)
    return changes.file_version_history(t.manifest_raw, t.commits)


def storage_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Bytes that a full backup needs by month, a year ahead."""
    t = _t(spark, root)
    return forecast.storage_forecast(t.manifest_raw, t.commits)


# ----------------------------------------------------------------- metadata


def metadata_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sorted facet sets per dataset version; writes the summary and rejected versions."""
    t = _t(spark, root)
    return outputs.run_metadata_summary(t.dataset_md, t.asset_md, scratch_path(spark, "metadata_summary"))


def specimen_tree(spark: SparkSession, root: str) -> DataFrame:
    """Specimen types at every depth of biosample chains; writes specimens and errors."""
    return outputs.run_specimen_tree(_t(spark, root).asset_md, scratch_path(spark, "specimen_tree"))


def metadata_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per-facet values added and removed between first and last backup."""
    t = _t(spark, root)
    return metadata.metadata_diff(t.dataset_md, t.asset_md, t.commits)


def facet_inventory(spark: SparkSession, root: str) -> DataFrame:
    """How many datasets report each facet value in their current metadata."""
    t = _t(spark, root)
    return metadata.facet_inventory(t.dataset_md, t.commits)


def asset_timestamp_repair(spark: SparkSession, root: str) -> DataFrame:
    """Current asset documents with +00:00 times rewritten to Z; writes documents, quarantine and save list."""
    t = _t(spark, root)
    return outputs.run_asset_timestamp_repair(
        t.asset_md, t.commits, scratch_path(spark, "asset_timestamp_repair")
    )


def metadata_document_tree_repair(spark: SparkSession, root: str) -> DataFrame:
    """Created/modified +00:00 values rewritten to Z at any depth of every document."""
    return metadata.metadata_tree_repair(_t(spark, root).asset_md)


# ------------------------------------------------------------------ reports


# The reports take an optional window: from_ts (inclusive) to to_ts (exclusive).
Time = datetime | str | None


def _report(spark: SparkSession, root: str, from_ts: Time, to_ts: Time) -> DataFrame:
    t = _t(spark, root)
    return report.change_report(t.commits, t.tags, t.manifest_raw, t.dataset_md, t.asset_md, from_ts, to_ts)


def change_flags(spark: SparkSession, root: str) -> DataFrame:
    """Changed flags per block for each dataset's first-to-last backup delta."""
    t = _t(spark, root)
    return report.change_flags(t.commits, t.manifest_raw, t.dataset_md, t.asset_md)


def change_report(spark: SparkSession, root: str, from_ts: Time = None, to_ts: Time = None) -> DataFrame:
    """Nested per-dataset change report: range delta, versions and since-latest delta."""
    return _report(spark, root, from_ts, to_ts)


def render_report_markdown(spark: SparkSession, root: str, from_ts: Time = None, to_ts: Time = None) -> DataFrame:
    """Each dataset's change report as markdown text."""
    return report.render_markdown(_report(spark, root, from_ts, to_ts))


def report_json_export(spark: SparkSession, root: str, from_ts: Time = None, to_ts: Time = None) -> DataFrame:
    """Each dataset's change report as one JSON and one YAML document; writes both per dataset."""
    return outputs.run_report_export(_report(spark, root, from_ts, to_ts), scratch_path(spark, "report_export"))


def upload_change_report(spark: SparkSession, root: str, from_ts: Time = None, to_ts: Time = None) -> DataFrame:
    """Writes JSON and markdown reports per dataset, resumably; returns their summary rows."""
    t = _t(spark, root)
    return report.run_upload_change_report(
        t.commits, t.tags, t.manifest_raw, t.dataset_md, t.asset_md,
        scratch_path(spark, "upload_change_report"), from_ts, to_ts,
    )


def monthly_upload_reports(
    spark: SparkSession, root: str, from_ts: Time = None, to_ts: Time = None,
    zone: str = monthly.DEFAULT_ZONE, layout: str = "markdown",
) -> DataFrame:
    """Net change and published versions of every dataset per calendar month; writes a document per dataset."""
    t = _t(spark, root)
    reports = monthly.monthly_upload_reports(t.commits, t.tags, t.manifest_raw, t.dataset_md, from_ts, to_ts, zone)
    return monthly.run_monthly_upload_reports(reports, scratch_path(spark, "monthly_upload_reports"), layout)


# ---------------------------------------------------------- mirror and copies


def mirror_sync_plan(spark: SparkSession, root: str) -> DataFrame:
    """Files to add, update or delete so that each mirror matches its listing; writes the plan and unlisted datasets."""
    t = _t(spark, root)
    return outputs.run_mirror_sync(t.api_assets, t.manifest_raw, t.commits, scratch_path(spark, "mirror_sync_plan"))


def offsite_copy_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Content that the offsite backup still lacks, dealt to workers by size; writes their lists and unheld keys."""
    t = _t(spark, root)
    return outputs.run_offsite_copy_schedule(
        t.manifest_raw, t.commits, t.whereis, t.annex_metadata, scratch_path(spark, "offsite_copy_schedule")
    )


def point_in_time_restore_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every file as it stood at the start of 2025, with where to restore it from; writes the plan."""
    t = _t(spark, root)
    return outputs.run_restore_plan(t.commits, t.manifest_raw, t.whereis, scratch_path(spark, "restore_plan"))


def release_restore_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether every released version can still be restored; writes the audit and the lost files."""
    t = _t(spark, root)
    return outputs.run_release_restore_audit(t.tags, t.manifest_raw, t.whereis, scratch_path(spark, "release_restore_audit"))


# --------------------------------------------------------------------- URLs


def draft_url_migration_plan(spark: SparkSession, root: str) -> DataFrame:
    """Plan replacing draft download URLs by version-free ones; writes plan, actions and datasets."""
    return outputs.run_draft_url_migration(
        _t(spark, root).whereis, scratch_path(spark, "draft_url_migration_plan")
    )


def url_plan_apply(spark: SparkSession, root: str) -> DataFrame:
    """Web registry after applying the draft-URL migration, maintained as a table."""
    return outputs.run_url_plan_apply(_t(spark, root).whereis, scratch_path(spark, "web_registry"))


def expected_asset_urls(spark: SparkSession, root: str) -> DataFrame:
    """Expected bucket and download URL of every API asset."""
    return urls.expected_asset_urls(_t(spark, root).api_assets)


def asset_url_reconcile_plan(spark: SparkSession, root: str, refuse_unsaved: bool = False) -> DataFrame:
    """URL additions and removals per annexed asset; writes actions, refusals and saves.

    With ``refuse_unsaved``, datasets with unsaved changes in their working copy get no actions.
    """
    t = _t(spark, root)
    return outputs.run_asset_url_reconcile(
        t.api_assets, t.manifest_raw, t.whereis, t.commits,
        scratch_path(spark, "asset_url_reconcile_plan"),
        urls.unsaved_datasets(t.worktree_status) if refuse_unsaved else None,
    )


def embargo_reregister_plan(spark: SparkSession, root: str) -> DataFrame:
    """Keys to move off the legacy remote in open, once-embargoed datasets; writes plan and removals."""
    t = _t(spark, root)
    return outputs.run_embargo_reregister(
        t.datasets, t.commits, t.manifest_raw, scratch_path(spark, "embargo_reregister_plan")
    )


def url_form_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Web-registry URLs per dataset by URL form."""
    return urls.url_form_inventory(_t(spark, root).whereis)


def obsolete_url_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Registry URLs on the obsolete asset store per dataset."""
    return urls.obsolete_url_inventory(_t(spark, root).whereis)


# ------------------------------------------------------------------- audits


def offsite_missing_stats(spark: SparkSession, root: str) -> DataFrame:
    """Current files on the web but not on the offsite backup, and how many are local."""
    t = _t(spark, root)
    return audit.offsite_missing_stats(t.manifest_raw, t.commits, t.whereis)


def subject_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Datasets whose declared subject count differs from their subject entries."""
    t = _t(spark, root)
    return audit.subject_count_audit(t.dataset_md, t.manifest_raw, t.commits, t.datasets)


def tag_release_plan(spark: SparkSession, root: str) -> DataFrame:
    """Releases to create for tags without one; writes the plan."""
    t = _t(spark, root)
    return outputs.run_tag_release(t.tags, t.datasets, scratch_path(spark, "tag_release_plan"))


def release_key_marking(spark: SparkSession, root: str) -> DataFrame:
    """New in-release marks for keys of release tags; appends them to the mark table once."""
    t = _t(spark, root)
    return outputs.run_release_key_marking(
        t.tags, t.manifest_raw, t.annex_metadata, scratch_path(spark, "key_metadata")
    )


def released_fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Released keys on the web not yet held locally; writes the fetch list."""
    t = _t(spark, root)
    return outputs.run_released_fetch(
        t.tags, t.manifest_raw, t.whereis, scratch_path(spark, "released_fetch_plan")
    )


def release_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each dataset's current annexed keys marked as released."""
    t = _t(spark, root)
    return audit.release_key_coverage(t.manifest_raw, t.commits, t.annex_metadata)


def key_release_tags(spark: SparkSession, root: str) -> DataFrame:
    """Sorted release tags of every marked key."""
    return audit.key_release_tags(_t(spark, root).annex_metadata)


def under_replicated_keys(spark: SparkSession, root: str) -> DataFrame:
    """Current annexed keys held by fewer than two remotes."""
    t = _t(spark, root)
    return audit.under_replicated_keys(t.manifest_raw, t.commits, t.whereis)


def orphan_registry_keys(spark: SparkSession, root: str) -> DataFrame:
    """Registry keys that no snapshot of their dataset references."""
    t = _t(spark, root)
    return audit.orphan_registry_keys(t.whereis, t.manifest_raw)


def remote_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each dataset's current annexed keys held by each remote."""
    t = _t(spark, root)
    return audit.remote_coverage(t.manifest_raw, t.commits, t.whereis)


def unregistered_web_keys(spark: SparkSession, root: str) -> DataFrame:
    """Current annexed files whose key has no web URL."""
    t = _t(spark, root)
    return audit.unregistered_web_keys(t.manifest_raw, t.commits, t.whereis)


def transfer_wanted_files(spark: SparkSession, root: str) -> DataFrame:
    """Current annexed files whose key has no distribution restriction."""
    t = _t(spark, root)
    return audit.transfer_wanted_files(t.manifest_raw, t.commits, t.annex_metadata)


# -------------------------------------------------------------------- units


def partial_unit_triage(spark: SparkSession, root: str) -> DataFrame:
    """Triage of the target dataset's backed-up units; writes moves, pushes and attach rows."""
    t = _t(spark, root)
    return outputs.run_partial_unit_triage(
        t.units, t.manifest_raw, t.commits, DEFAULT_TARGET, scratch_path(spark, "partial_unit_triage")
    )


def unit_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Backed-up units per owner dataset and triage state."""
    t = _t(spark, root)
    return units.unit_state_summary(t.units, t.manifest_raw, t.commits)


def unit_backup_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Backed-up units per owner dataset still waiting to be attached, by state, with the oldest."""
    t = _t(spark, root)
    return units.unit_backup_backlog(t.units, t.manifest_raw, t.commits)


def loose_unit_attach_plan(spark: SparkSession, root: str) -> DataFrame:
    """Save rows attaching each unit at its path; writes the plan."""
    return outputs.run_loose_unit_attach(_t(spark, root).units, scratch_path(spark, "loose_unit_attach_plan"))


def array_store_backup_plan(spark: SparkSession, root: str) -> DataFrame:
    """Array stores that are attached, await attaching or still need a backup; writes the plan and the latter."""
    t = _t(spark, root)
    return outputs.run_array_store_backup(
        t.api_assets, t.config_lines, t.units, scratch_path(spark, "array_store_backup_plan")
    )


# ------------------------------------------------------------ config / logs


def gitmodules_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First block per submodule name, sorted; writes blocks, rewritten files and errors."""
    return outputs.run_gitmodules_dedup(_t(spark, root).config_lines, scratch_path(spark, "gitmodules_dedup"))


def access_status_listing(spark: SparkSession, root: str) -> DataFrame:
    """Datasets whose access status matches the pattern."""
    return config.access_status_listing(_t(spark, root).datasets, DEFAULT_ACCESS_PATTERN)


def update_shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Regular or heavy update shard of every dataset."""
    return config.update_shard_assignment(_t(spark, root).datasets)


def backup_run_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Runs with error output; writes the filtered run output and the alerts."""
    return outputs.run_backup_run_alerts(_t(spark, root).log_lines, scratch_path(spark, "backup_run_alerts"))


# ------------------------------------------------------------------- approx


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct content keys per dataset over all snapshots."""
    return approx.approx_distinct_keys(_t(spark, root).manifest_raw)


def approx_file_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 file size per current snapshot."""
    t = _t(spark, root)
    return approx.approx_file_size_quantiles(t.manifest_raw, t.commits)


def approx_top_extensions(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent file suffixes over all snapshots."""
    return approx.approx_top_extensions(_t(spark, root).manifest_raw)


def approx_archive_bytes_by_remote(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per remote estimated from a hash sample of registry keys."""
    t = _t(spark, root)
    return approx.approx_archive_bytes_by_remote(t.whereis, t.manifest_raw)


# ------------------------------------------------------------------- ingest


def manifest_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Normalized manifest written partitioned by dataset, with quarantine."""
    out = scratch_path(spark, "manifest")
    files = ingest.write_manifest(_t(spark, root).manifest_raw, f"{out}/files", f"{out}/quarantine")
    return files.select("dataset_id", "version_id", "path", "key", "size", "subject", "annexed")


def commit_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed commits and tags written with rejected rows reported."""
    t = _t(spark, root)
    typed, _ = ingest.write_commit_history(t.commits, t.tags, scratch_path(spark, "history"))
    return typed


def asset_metadata_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Document status per version; writes parsed assets and the quarantine."""
    return ingest.write_asset_metadata(_t(spark, root).asset_md, scratch_path(spark, "asset_metadata"))


def url_registry_ingest(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated registry written partitioned by dataset."""
    return ingest.write_registry(_t(spark, root).whereis, scratch_path(spark, "registry"))


def api_listing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One API asset row per dataset path written, with conflicting paths."""
    table, _ = ingest.write_api_listing(_t(spark, root).api_assets, scratch_path(spark, "api_listing"))
    return table.select("dataset_id", "path", "asset_id", "zarr", "conflict")


def backup_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run log rows appended once to a day-partitioned table."""
    out = scratch_path(spark, "backup_log")
    ingest.append_backup_log(spark, _t(spark, root).log_lines, out)
    return ingest.read_backup_log(spark, out).drop("day")


def current_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current-files table brought up to each dataset's newest commit."""
    t = _t(spark, root)
    table = scratch_path(spark, "current_files")
    tables.merge_current_snapshot(spark, t.manifest_raw, t.commits, table)
    return tables.read_current_table(spark, table)


def snapshot_ingest_restart(spark: SparkSession, root: str) -> DataFrame:
    """Normalized manifests of all commits not ingested before."""
    t = _t(spark, root)
    table = scratch_path(spark, "snapshot_ingest")
    tables.ingest_new_snapshots(spark, t.manifest_raw, t.commits, table)
    return tables.read_ingested(spark, table)


# ---------------------------------------------------------------- streaming


def backup_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming per-run error alerts from the log table."""
    work = scratch_path(spark, "backup_alerts")
    src = incremental.table_stream(spark, root, "log_lines", LOG_LINES)
    q = incremental.start(incremental.backup_alerts(src), f"{work}/checkpoint", f"{work}/out")
    q.awaitTermination()
    return incremental.alerts_view(incremental.read_upserts(spark, f"{work}/out", ["run"]))


def error_rate_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming error, noise and total lines per UTC hour."""
    work = scratch_path(spark, "error_rate")
    src = incremental.table_stream(spark, root, "log_lines", LOG_LINES)
    q = incremental.start(incremental.error_rate_hourly(src), f"{work}/checkpoint", f"{work}/out")
    q.awaitTermination()
    return incremental.read_upserts(spark, f"{work}/out", ["hour"])


def latest_commit_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming latest backup commit per dataset."""
    work = scratch_path(spark, "latest_commit")
    src = incremental.table_stream(spark, root, "commits", COMMITS)
    q = incremental.start(incremental.latest_commit(src), f"{work}/checkpoint", f"{work}/out")
    q.awaitTermination()
    return incremental.read_upserts(spark, f"{work}/out", ["dataset_id"])


def registry_change_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming draft-URL migration plan from registry rows."""
    work = scratch_path(spark, "registry_changes")
    src = incremental.table_stream(spark, root, "whereis", WHEREIS)
    q = incremental.start_registry_changes(src, f"{work}/checkpoint", f"{work}/out")
    q.awaitTermination()
    return spark.read.schema(
        "dataset_id string, key string, old_url string, new_url string"
    ).parquet(f"{work}/out")
