"""The command line. ``claimroles --help`` lists the commands."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimroles.audits.motor.vehicles import DROP_OFF_STAGES
from claimroles.errors import (
    DuplicateKeysError,
    MigrationError,
    SchemaError,
    SettingError,
)
from claimroles.operators.ordering import sort_globally
from claimroles.plans.cleaning import EXPOSURE_TABLES, clean_exposures
from claimroles.plans.databases import bucket_extract
from claimroles.plans.delta import load_as_of, merge_delta
from claimroles.plans.export import export_reports
from claimroles.plans.household_audit import HouseholdParameters, run_household_audit
from claimroles.plans.load import load_roles, check_no_duplicate_keys
from claimroles.plans.migration import BLOCKING_CHECK, run_migration
from claimroles.plans.motor_audit import MotorParameters, run_motor_audit
from claimroles.plans.packs import get_latest_pack
from claimroles.plans.release import release_roles
from claimroles.plans.report_order import sort_report
from claimroles.queries import checks, household, motor, steps
from claimroles.roles.policies import OWN_CASE, POLICIES
from claimroles.roles.target import read_roles, role_table
from claimroles.session import ROLE_CACHE, get_session
from claimroles.sources.catalog import CatalogTable, Layout
from claimroles.sources.locations import RAW_TABLES, Locations
from claimroles.sources.publishing import Publication
from claimroles.sources.reading import CATALOG_PREFIX
from claimroles.sources.scratch import keep, scratch_scope
from claimroles.sources.staging import Staging, read_staging
from claimroles.sources.views import resolve_target_folder
from claimroles.streaming.arrivals import read_landing_stream
from claimroles.streaming.case_links import case_link_table, maintain_case_links
from claimroles.streaming.contact_roles import maintain_contact_roles
from claimroles.streaming.orphan_incidents import (
    daily_count_table,
    maintain_daily_counts,
)

REPORTS = {
    name: query
    for module in (steps, checks, motor, household)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
TABLES = {
    "roles": role_table,
    "case-links": case_link_table,
    "daily-counts": daily_count_table,
}

# Left out, each of these takes the default of the report that it is passed to.
REPORT_OPTIONS = {
    "role": {"help": "show one role"},
    "case_id": {"type": int, "help": "show one case"},
    "problem": {"help": "the vehicle gap to list: P1, P2 or P3"},
    "kind": {"help": "the first-party exposure to list: AD or PA"},
    "shared_role": {"help": "the role whose shared exposures are listed"},
    "single_roles": {"nargs": "+", "help": "the roles allowed only once per incident"},
    "hire_roles": {"nargs": "+", "help": "the roles that count as hire companies"},
    "show_ok": {
        "action": "store_true",
        "default": None,
        "help": "also list roles that are fine",
    },
    "sample_rows": {"type": int, "help": "the number of incident IDs to show"},
}
OPTIONS = {
    "input": {"help": f"the extract's folder, or {CATALOG_PREFIX}DATABASE"},
    "raw_input": {
        "help": f"the folder or database of {', '.join(RAW_TABLES)}, if it is another"
    },
    "cleaned": {
        "help": "take both exposure tables from this output of the clean command"
    },
    "source": {
        "action": "append",
        "metavar": "TABLE=LOCATION",
        "help": "take one table from another folder or database; may be repeated",
    },
    "target": {"help": f"the table's folder, or {CATALOG_PREFIX}DATABASE.TABLE"},
    "view": {"help": "the name to read the target by, as DATABASE.VIEW"},
    "database": {"help": "the database of the catalog to fill"},
    "buckets": {
        "type": int,
        "help": "the buckets of each table, and so the tasks of each join",
    },
    "role_cache": {
        "help": "a folder that keeps each extract's roles for reports without a target"
    },
    "cell_chars": {
        "type": int,
        "help": "save longer lists in side tables, one entry to a row",
    },
    "output": {"help": "the folder for the reports"},
    "policy": {
        "choices": POLICIES,
        "default": OWN_CASE.name,
        "help": "the linking policy",
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "leave out rows created from this time on",
    },
    "if_changed": {
        "action": "store_true",
        "help": "skip a load that would change nothing",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "the time that the target was loaded as of",
    },
    "arrivals": {
        "help": f"the folder or {CATALOG_PREFIX}TABLE in which Parquet files arrive"
    },
    "motor_arrivals": {"help": "the folder or table in which motor exposures arrive"},
    "household_arrivals": {
        "help": "the folder or table in which household exposures arrive"
    },
    "every": {"help": "keep running at this interval, such as '10 minutes'"},
    "files_per_batch": {"type": int, "help": "the most files to take in one batch"},
    "table": {"choices": TABLES, "default": "roles", "help": "what the target holds"},
    "save_to": {
        "help": "write all rows to this new folder instead of printing the first ones"
    },
    "save_as": {"help": "make all rows the content of this catalog table"},
    "format": {"default": "parquet", "help": "the format to save in, such as csv"},
    "order_by": {
        "nargs": "+",
        "help": "the columns to sort by, in place of the usual order",
    },
    **REPORT_OPTIONS,
}

_MAX_PRINTED_ROWS = 60
_INPUT_OPTIONS = ("raw_input", "cleaned", "source")
_STREAM_OPTIONS = ("every", "files_per_batch")
_RESULT_OPTIONS = ("save_to", "save_as", "format", "order_by")


def clean(spark: SparkSession, args: Namespace) -> None:
    """Write exposure tables without repeats or conflicts, and quarantine the conflicting rows."""
    cleaned = clean_exposures(_load_staging(spark, args), args.output)
    _show(cleaned.account())
    print(
        f"the tables are in {cleaned.location}; load them with --cleaned {args.output}"
    )


def bucket(spark: SparkSession, args: Namespace) -> None:
    """Copy the extract to a database, filed by its join keys, so that loads shuffle less."""
    print(
        f"load with --input {bucket_extract(_load_staging(spark, args), args.database, args.buckets)}"
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Work out all roles and replace the target."""
    staging = _load_staging(spark, args)
    policy = POLICIES[args.policy]
    if args.as_of is None:
        load_roles(staging, args.target, policy, args.if_changed)
    elif args.if_changed:
        raise SettingError(
            "--if-changed is for full loads, and does not go with --as-of"
        )
    else:
        load_as_of(staging, args.target, args.as_of, policy)
        try:
            if policy.needs_one_exposure_per_case:
                check_no_duplicate_keys(staging.as_of(args.as_of), args.target)
        except DuplicateKeysError as found:
            print(
                f"warning: the lowest exposure was taken, but {found}", file=sys.stderr
            )
    print(f"{args.target} holds {read_roles(spark, args.target).count()} roles")


def merge(spark: SparkSession, args: Namespace) -> None:
    """Bring the target up to date with the contacts and exposures created since a time."""
    staging = _load_staging(spark, args)
    policy = POLICIES[args.policy]
    changes = merge_delta(staging, args.target, args.since, policy)
    _show(changes.groupBy("change").count())
    _save(changes, args)


def audit_motor(spark: SparkSession, args: Namespace) -> None:
    """Save the 26 motor reports."""
    staging = _load_staging(spark, args)
    loaded = read_roles(spark, args.target)
    parameters = MotorParameters(**_get_provided_options(args, REPORT_OPTIONS))
    _show(run_motor_audit(staging, loaded, args.output, parameters).contents())


def audit_household(spark: SparkSession, args: Namespace) -> None:
    """Save the 15 household reports."""
    staging = _load_staging(spark, args)
    loaded = read_roles(spark, args.target)
    parameters = HouseholdParameters(**_get_provided_options(args, REPORT_OPTIONS))
    _show(run_household_audit(staging, loaded, args.output, parameters).contents())


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Check, load, audit and sign off. After a stop, the same command finishes the run."""
    sheet = run_migration(_load_staging(spark, args), args.target, args.output)
    _show(sheet)
    if not sheet.where(col("check_name") == BLOCKING_CHECK).first().passed:
        raise MigrationError(
            f"duplicate keys blocked the load; see {args.output}/sign_off"
        )


def export_audits(spark: SparkSession, args: Namespace) -> None:
    """Save the reports of both audits for the analysts, each in order across all its files."""
    staging = _load_staging(spark, args)
    loaded = read_roles(spark, args.target)
    _show(
        export_reports(
            staging, loaded, args.output, cell_chars=args.cell_chars
        ).contents()
    )


def release(spark: SparkSession, args: Namespace) -> None:
    """Split the loaded roles into a handover of clean claims and a quarantine with reasons."""
    staging = _load_staging(spark, args)
    loaded = read_roles(spark, args.target)
    _show(release_roles(staging, loaded, args.output).contents())


def stream_roles(spark: SparkSession, args: Namespace) -> None:
    """Upsert the roles of arriving contacts into the target."""
    contacts = read_landing_stream(
        spark, "contacts", args.arrivals, args.files_per_batch
    )
    staging = _load_staging(spark, args)
    policy = POLICIES[args.policy]
    maintain_contact_roles(
        contacts, staging, args.target, policy, args.every
    ).awaitTermination()


def stream_links(spark: SparkSession, args: Namespace) -> None:
    """Keep each motor case's picks current as exposures arrive."""
    exposures = read_landing_stream(
        spark, "exposures_motor", args.arrivals, args.files_per_batch
    )
    maintain_case_links(exposures, args.target, args.every).awaitTermination()


def stream_orphans(spark: SparkSession, args: Namespace) -> None:
    """Count missing and dangling incidents per day as exposures arrive."""
    maintain_daily_counts(
        read_landing_stream(
            spark, "exposures_motor", args.motor_arrivals, args.files_per_batch
        ),
        read_landing_stream(
            spark, "exposures_household", args.household_arrivals, args.files_per_batch
        ),
        _load_staging(spark, args).incidents,
        args.target,
        args.every,
    ).awaitTermination()


def report(spark: SparkSession, args: Namespace) -> None:
    """Run one report, check or step of the load."""
    query = REPORTS[args.name]
    parameters = _get_provided_options(args, ["target", *REPORT_OPTIONS])
    if unknown := set(parameters).difference(inspect.signature(query).parameters):
        raise SettingError(
            f"{args.name} does not take {', '.join(map(_flag, sorted(unknown)))}"
        )
    if args.role_cache is not None:
        spark.conf.set(ROLE_CACHE, args.role_cache)
    with scratch_scope(spark):
        _output_report(query(spark, _resolve_locations(args), **parameters), args)


def export(spark: SparkSession, args: Namespace) -> None:
    """Print the target's current rows, or save them as plain files or a catalog table."""
    if args.table == "roles":
        _output_result(read_roles(spark, args.target), args)
    else:
        table = TABLES[args.table](spark, args.target)
        table.check()
        _output_result(table.read(), args)


def export_report(spark: SparkSession, args: Namespace) -> None:
    """Print one report of a saved pack, or save it for an analyst, for example as CSV."""
    pack = get_latest_pack(spark, args.output)
    if pack is None:
        raise SchemaError(f"no reports have been published at {args.output}")
    _output_report(pack.report(args.name), args)


def expose(spark: SparkSession, args: Namespace) -> None:
    """Add a catalog view of the target, which then follows every load, merge and stream batch."""
    table = TABLES[args.table](spark, args.target)
    table.check()
    table.expose(args.view)
    print(f"{CATALOG_PREFIX}{args.view} follows {table.location}")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Fold the target's pending changes into one plain Parquet folder."""
    table = TABLES[args.table](spark, args.target)
    table.check()
    print(f"{table.location}/{table.compact().subfolders[0]}")


def status(spark: SparkSession, args: Namespace) -> None:
    """Say which subfolders of a target or report folder are current, and which may be deleted."""
    location = resolve_target_folder(spark, args.target)
    if location is None:
        folders = CatalogTable(
            spark, args.target.removeprefix(CATALOG_PREFIX)
        ).folders()
        for folder, is_current in folders.items():
            print("current" if is_current else "unused", folder)
        return
    publication = Publication(spark, location)
    version = publication.current()
    print(f"version {version.number}: {version.content or 'nothing published'}")
    for name in version.subfolders:
        print(f"current {publication.folder / name}")
    for name in publication.unused_subfolders():
        print(f"unused {publication.folder / name}")


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(
        "claimroles", description="Migrate and audit claim contact roles."
    )
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def command(
        run: Callable, required: Sequence[str], *optional: str
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for option in (
            *required,
            *(_INPUT_OPTIONS if "input" in required else ()),
            *optional,
        ):
            subparser.add_argument(
                _flag(option), required=option in required, **OPTIONS[option]
            )
        return subparser

    audited = ["input", "target", "output"]
    command(clean, ["input", "output"])
    command(bucket, ["input", "database"], "buckets")
    command(load, ["input", "target"], "policy", "as_of", "if_changed")
    command(
        merge, ["input", "target", "since"], "policy", "save_to", "save_as", "format"
    )
    command(audit_motor, audited, *inspect.signature(MotorParameters).parameters)
    command(
        audit_household, audited, *inspect.signature(HouseholdParameters).parameters
    )
    command(migrate, audited)
    command(export_audits, audited, "cell_chars")
    command(release, audited)
    command(stream_roles, ["input", "arrivals", "target"], "policy", *_STREAM_OPTIONS)
    command(stream_links, ["arrivals", "target"], *_STREAM_OPTIONS)
    command(
        stream_orphans,
        ["input", "motor_arrivals", "household_arrivals", "target"],
        *_STREAM_OPTIONS,
    )
    single = command(
        report, ["input"], "target", "role_cache", *REPORT_OPTIONS, *_RESULT_OPTIONS
    )
    single.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="one of: %(choices)s"
    )
    command(export, ["target"], "table", *_RESULT_OPTIONS)
    command(export_report, ["output"], *_RESULT_OPTIONS).add_argument(
        "name", metavar="NAME"
    )
    command(expose, ["target", "view"], "table")
    command(compact, ["target"], "table")
    command(status, ["target"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimroles").setLevel(logging.INFO)
    try:
        args.run(get_session(), args)
    except MigrationError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _flag(option: str) -> str:
    return f"--{option.replace('_', '-')}"


def _load_staging(spark: SparkSession, args: Namespace) -> Staging:
    return read_staging(spark, _resolve_locations(args))


def _resolve_locations(args: Namespace) -> Locations:
    locations = Locations(args.input)
    if args.raw_input:
        locations = locations.with_tables(args.raw_input, *RAW_TABLES)
    if args.cleaned:
        locations = locations.with_tables(args.cleaned, *EXPOSURE_TABLES)
    for source in args.source or ():
        table, _, location = source.partition("=")
        if not location:
            raise SettingError(f"--source takes TABLE=LOCATION, not {source}")
        locations = locations.with_tables(location, table)
    return locations


def _get_provided_options(args: Namespace, options: Iterable[str]) -> dict[str, object]:
    values = {option: getattr(args, option, None) for option in options}
    return {option: value for option, value in values.items() if value is not None}


def _output_report(rows: DataFrame, args: Namespace) -> None:
    _output_result(rows if args.order_by else sort_report(args.name, rows), args)
    if args.name == motor.motor_lost_case_funnel.__name__:
        print(
            "\n".join(
                f"stage {stage}: {meaning}"
                for stage, meaning in DROP_OFF_STAGES.items()
            )
        )


def _output_result(rows: DataFrame, args: Namespace) -> None:
    if args.order_by:
        rows = sort_globally(keep(rows), *args.order_by)
    if args.save_to or args.save_as:
        _save(rows, args)
    else:
        _show(rows)


def _save(rows: DataFrame, args: Namespace) -> None:
    if args.save_to:
        rows.write.save(args.save_to, args.format, header=True)
    if args.save_as:
        CatalogTable(
            rows.sparkSession, args.save_as, Layout(args.format.lower())
        ).replace(rows)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_PRINTED_ROWS, truncate=False)
