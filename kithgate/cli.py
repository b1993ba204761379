"""Command-line interface. Run as `python -m kithgate <job> --store ...` or through spark-submit."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from kithgate.jobs import (
    access,
    groups,
    intake,
    loading,
    memberships,
    merging,
    nightly,
    replay,
    search,
    upkeep,
)
from kithgate.jobs.access_upkeep import advance_access_cache
from kithgate.learning import duplicate_contacts, opt_out_risk, unusual_grants
from kithgate.queries.catalog import get_all_queries
from kithgate.session import build_session
from kithgate.sources.exports import FORMATS
from kithgate.sources.schemas import ddl
from kithgate.sources.store import Store
from kithgate.streaming import access as access_streams
from kithgate.streaming import deadline
from kithgate.streaming import relationships as relationship_streams
from kithgate.streaming import subscriptions as subscription_streams
from kithgate.streaming.batches import Inbox

# Each job becomes a subcommand named after its function. Its parameter names determine the CLI options.
JOBS = (
    nightly.nightly_upkeep,
    loading.load_snapshot,
    loading.compact_table,
    loading.bucket_table,
    loading.export_table,
    loading.import_table,
    loading.upgrade_relationship_schema,
    access.publish_permitted_sets,
    access.publish_visible_contacts,
    access.publish_audiences,
    access.publish_reach_index,
    access.decide_requests,
    access.decide_by_index,
    access.refresh_access_cache,
    advance_access_cache,
    access.fill_cache_for_readers,
    access.extract_for_user,
    search.refresh_name_index,
    search.answer_searches,
    intake.normalize_forms,
    intake.ingest_forms,
    intake.save_forms,
    intake.ingest_creates,
    intake.validate_edits,
    intake.upsert_relationships,
    replay.replay_relationship_writes,
    upkeep.expire_relationships,
    upkeep.delete_relationships,
    upkeep.toggle_relationships,
    upkeep.purge_contact_links,
    upkeep.force_type_permissions,
    upkeep.set_household_heads,
    memberships.inherit_memberships,
    memberships.repair_inherited_memberships,
    memberships.expire_retyped_memberships,
    memberships.revoke_backdated_memberships,
    merging.resolve_merge_chains,
    merging.merge_contacts,
    merging.merge_contact_relationships,
    merging.merge_contact_groups,
    groups.add_to_groups,
    groups.remove_from_groups,
    groups.save_group_statuses,
    groups.sync_contact_groups,
    groups.add_search_results_to_groups,
    groups.replay_group_requests,
    groups.save_group_criteria,
    groups.convert_saved_searches,
    groups.refresh_group_members,
    relationship_streams.follow_changes,
    relationship_streams.follow_writes,
    relationship_streams.maintain_access_cache,
    deadline.follow_changes_within,
    deadline.audit_deliveries,
    subscription_streams.track_statuses,
    subscription_streams.count_daily,
    access_streams.deliver_records,
    access_streams.alert_on_denials,
    duplicate_contacts.learn_duplicate_contacts,
    unusual_grants.learn_unusual_grants,
    opt_out_risk.learn_opt_out_risk,
)


@dataclass(frozen=True)
class _Parameter:
    """The CLI options for one job parameter and the function that resolves its value from the parsed arguments."""

    options: dict[str, dict]
    value: Callable[[argparse.Namespace, Store], object]


def _feed_parameter(name: str, table: str) -> _Parameter:
    def read_feed(args: argparse.Namespace, store: Store):
        path = getattr(args, name)
        return (
            store.spark.read.schema(ddl(table)).parquet(path)
            if path
            else store.latest().read(table)
        )

    return _Parameter(
        {
            f"--{name}": {
                "help": f"folder of {table} rows (default: the store's own, less any quarantined)"
            }
        },
        read_feed,
    )


_FEED_TABLES = {"requests": "user_request", "changes": "relationship_change"}

_PARAMETERS = {
    "store": _Parameter(
        {
            "--store": {
                "required": True,
                "help": "folder in which versions are published",
            },
            "--source": {
                "help": "folder of source tables that an empty store starts from"
            },
        },
        lambda args, store: store,
    ),
    "source": _Parameter({}, lambda args, store: args.source),
    **{name: _feed_parameter(name, table) for name, table in _FEED_TABLES.items()},
    "as_of": _Parameter(
        {"--date": {"required": True, "type": date.fromisoformat}},
        lambda args, store: args.date,
    ),
    "day": _Parameter(
        {"--date": {"type": date.fromisoformat, "help": "(default: the current day)"}},
        lambda args, store: args.date,
    ),
    "lateness": _Parameter(
        {"--lateness-hours": {"required": True, "type": float}},
        lambda args, store: timedelta(hours=args.lateness_hours),
    ),
    "user_id": _Parameter(
        {"--user": {"required": True, "type": int}}, lambda args, store: args.user
    ),
    "group_id": _Parameter(
        {"--group": {"required": True, "type": int}}, lambda args, store: args.group
    ),
    "criteria": _Parameter(
        {"--criteria": {"required": True, "help": "as JSON"}},
        lambda args, store: args.criteria,
    ),
    "buckets": _Parameter(
        {"--buckets": {"required": True, "type": int}}, lambda args, store: args.buckets
    ),
    "keys": _Parameter({"--keys": {"nargs": "+"}}, lambda args, store: args.keys),
    "cutoff": _Parameter(
        {"--cutoff": {"required": True, "type": date.fromisoformat}},
        lambda args, store: args.cutoff,
    ),
    "cascade": _Parameter(
        {"--cascade": {"action": "store_true"}}, lambda args, store: args.cascade
    ),
    "force": _Parameter(
        {"--force": {"action": "store_true"}}, lambda args, store: args.force
    ),
    "table": _Parameter(
        {"--table": {"required": True}}, lambda args, store: args.table
    ),
    "folder": _Parameter(
        {"--folder": {"required": True}}, lambda args, store: args.folder
    ),
    "file_format": _Parameter(
        {"--format": {"required": True, "choices": FORMATS}},
        lambda args, store: args.format,
    ),
    "threshold": _Parameter(
        {"--threshold": {"type": int, "default": access_streams.DENIALS_PER_ALERT}},
        lambda args, store: args.threshold,
    ),
    "users": _Parameter(
        {
            "--users": {
                "help": "Parquet folder with a user_id column (default: all users)"
            }
        },
        lambda args, store: (
            store.spark.read.parquet(args.users) if args.users else None
        ),
    ),
    "access": _Parameter(
        {
            "--access-store": {
                "help": "store that publishes who sees whom (default: --store)"
            }
        },
        lambda args, store: (
            Store(store.spark, args.access_store) if args.access_store else store
        ),
    ),
    "inbox": _Parameter(
        {
            "--inbox": {
                "required": True,
                "help": "folder in which the feed's files arrive",
            },
            "--files-per-batch": {"type": int},
            "--state-partitions": {
                "type": int,
                "help": "fixed once the stream has started",
            },
            "--interval": {
                "help": "keep running, with a batch this often (default: stop once caught up)"
            },
        },
        lambda args, store: Inbox(
            args.inbox, args.files_per_batch, args.interval, args.state_partitions
        ),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or query."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.job
        and "source" in inspect.signature(args.job).parameters
        and not args.source
    ):
        parser.error("this job needs --source")
    spark = SparkSession.getActiveSession() or build_session()
    if args.job:
        _run_job(spark, args)
    else:
        _run_query(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kithgate", description="Access control and contact upkeep on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    query_parser = subparsers.add_parser(
        "query",
        help="Run a ready-made query on a source folder, changing nothing.",
        epilog="\n".join(
            f"{name}\n    {query_fn.__doc__}"
            for name, query_fn in get_all_queries().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.set_defaults(job=None)
    query_parser.add_argument(
        "name",
        choices=sorted(get_all_queries()),
        metavar="name",
        help="one of the queries below",
    )
    query_parser.add_argument("--source", required=True, help="folder of source tables")
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show the first rows)",
    )
    query_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the day to evaluate on, for queries that have one",
    )

    for job in JOBS:
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        job_parser.set_defaults(job=job)
        param_names = inspect.signature(job).parameters
        for name in param_names:
            aliases = ["--feed"] if _FEED_TABLES.keys() & param_names == {name} else []
            for option, option_kwargs in _PARAMETERS[name].options.items():
                job_parser.add_argument(option, *aliases, **option_kwargs)
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store, args.source)
    result = args.job(
        **{
            name: _PARAMETERS[name].value(args, store)
            for name in inspect.signature(args.job).parameters
        }
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    print(f"{store.root} is at version {store.latest().number}")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_all_queries()[args.name]
    date_params = (
        {"as_of", "cutoff"} & set(inspect.signature(query).parameters)
        if args.date
        else ()
    )
    result = query(spark, args.source, **dict.fromkeys(date_params, args.date))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
