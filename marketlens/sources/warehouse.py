"""The SQL warehouse the analyses publish to, reached over JDBC.

Writes replace the target table (rows and schema) and insert from every partition
in parallel batches; reads can be split into parallel range scans on a numeric
column.  Any JDBC database works; PostgreSQL is the usual target.  Without a
configured server, an embedded Derby database under the session's checkpoint
folder stands in (one per application, as Derby admits a single JVM; only for
local sessions and tests).
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import checkpoint_root

# Session settings naming the warehouse.
URL_CONF = "spark.marketlens.warehouse.url"
USER_CONF = "spark.marketlens.warehouse.user"
PASSWORD_CONF = "spark.marketlens.warehouse.password"
DRIVER_CONF = "spark.marketlens.warehouse.driver"

ROWS_PER_READ = 1_000_000
MAX_WRITERS = 64

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
POSTGRES_DRIVER = "org.postgresql.Driver"


@dataclass(frozen=True)
class Warehouse:
    url: str
    properties: dict[str, str] = field(default_factory=dict)

    def overwrite(
        self,
        df: DataFrame,
        table: str,
        *,
        batch_size: int = 10_000,
        num_partitions: int = MAX_WRITERS,
        truncate: bool = False,
    ) -> None:
        """Create or replace ``table`` with ``df``; each partition inserts in batches.

        ``truncate`` keeps the existing table definition (indexes, grants) and only
        empties it, when the schema is unchanged.  ``num_partitions`` caps the
        number of concurrent writer connections.
        """
        (
            df.write.mode("overwrite")
            .option("batchsize", batch_size)
            .option("truncate", truncate)
            .option("numPartitions", num_partitions)
            .jdbc(self.url, table, properties=dict(self.properties))
        )

    def publish(self, df: DataFrame, table: str, rows_per_read: int = ROWS_PER_READ) -> DataFrame:
        """Create or replace ``table`` with ``df`` and return the stored rows.

        The table gets exactly the columns of ``df``.  The rows are read back in parallel, one
        range of stored rows for every ``rows_per_read``.
        """
        self.overwrite(df, table)
        rows = self.read(f"(SELECT count(*) AS n FROM {table}) counted").first()[0]
        parts = math.ceil(rows / rows_per_read)
        driver = self.properties.get("driver")
        if parts > 1 and driver == POSTGRES_DRIVER:
            size = f"pg_relation_size('{table}') / current_setting('block_size')::bigint"
            pages = self.read(f"(SELECT {size} AS pages) sized").first()[0]
            return self._read_where(table, page_ranges(int(pages), parts))
        if parts > 1 and driver == DERBY_DRIVER:
            numbered = f"(SELECT t.*, ROW_NUMBER() OVER () AS stored_row FROM {table} t) numbered"
            stored = self.read(numbered, column="stored_row", lower=1, upper=rows + 1, num_partitions=parts)
            return stored.select(*df.columns)
        return self.read(table)

    def read_evenly(self, table: str, column: str, num_partitions: int | None = None) -> DataFrame:
        """Read ``table`` in ranges of a numeric ``column`` that hold about equally many rows.

        Without ``num_partitions`` there is one range for every ``ROWS_PER_READ`` rows.  A value
        never falls into two ranges, so a very common one makes its range larger.
        """
        spread = f'(SELECT min("{column}") AS low, max("{column}") AS high, count(*) AS n FROM {table}) spread'
        low, high, rows = self.read(spread).first()
        parts = num_partitions or math.ceil(rows / ROWS_PER_READ)
        if parts < 2 or low is None:
            return self.read(table)
        one_column = f'(SELECT "{column}" FROM {table}) one_column'
        values = self.read(one_column, column=column, lower=math.floor(low), upper=math.ceil(high) + 1, num_partitions=parts)
        cuts = values.approxQuantile(column, [i / parts for i in range(1, parts)], 0.001)
        return self._read_where(table, value_ranges(column, cuts))

    def _read_where(self, table: str, ranges: list[str]) -> DataFrame:
        """Read ``table`` in one partition per condition."""
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        props = dict(self.properties, fetchsize="10000", preferTimestampNTZ="true")
        return spark.read.jdbc(self.url, table, predicates=ranges, properties=props)

    def read(
        self,
        table: str,
        *,
        column: str | None = None,
        lower: int | None = None,
        upper: int | None = None,
        num_partitions: int | None = None,
        fetch_size: int = 10_000,
    ) -> DataFrame:
        """Read ``table``; with ``column``, bounds and ``num_partitions``, in parallel.

        The bounds only set the split points: rows below ``lower``, above ``upper``
        or with a NULL split value are still read, each exactly once.  Times come back
        naive, as they were written.
        """
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        props = dict(self.properties, fetchsize=str(fetch_size), preferTimestampNTZ="true")
        if column is None:
            return spark.read.jdbc(self.url, table, properties=props)
        if lower is None or upper is None or num_partitions is None:
            raise ValueError("a split column needs lower, upper and num_partitions")
        return spark.read.jdbc(
            self.url,
            table,
            column=column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=num_partitions,
            properties=props,
        )

    def preview(self, table: str, n: int = 10) -> DataFrame:
        """Up to ``n`` stored rows of ``table``, no row more often than it is stored."""
        return self.read(table).limit(n)


def page_ranges(pages: int, parts: int) -> list[str]:
    """Conditions that split a PostgreSQL table of ``pages`` pages by where its rows are stored."""
    cuts = sorted({pages * i // parts for i in range(1, parts)} - {0})
    return _ranges("ctid", [f"'({cut},0)'::tid" for cut in cuts])


def value_ranges(column: str, cuts: list[float]) -> list[str]:
    """Conditions that split rows at the given values of a column; NULL belongs to the first range."""
    first, *others = _ranges(f'"{column}"', [repr(cut) for cut in sorted(set(cuts))])
    return [f'({first}) OR "{column}" IS NULL', *others]


def _ranges(name: str, cuts: list[str]) -> list[str]:
    """Conditions that hold each value exactly once: below the first cut, between cuts, from the last cut on."""
    bounds = zip([None, *cuts], [*cuts, None])
    found = [" AND ".join(f"{name} {op} {cut}" for op, cut in ((">=", a), ("<", b)) if cut) for a, b in bounds]
    return [condition or "1 = 1" for condition in found]


def postgres_warehouse(
    host: str, database: str, user: str, password: str, port: int = 5432
) -> Warehouse:
    """A PostgreSQL warehouse; strings are sent untyped so the server casts them."""
    return Warehouse(
        f"jdbc:postgresql://{host}:{port}/{database}",
        {
            "user": user,
            "password": password,
            "driver": POSTGRES_DRIVER,
            "stringtype": "unspecified",
        },
    )


def embedded_warehouse(folder: str) -> Warehouse:
    """An embedded Derby database in ``folder``, a path or file URI (created on first use).

    Derby takes a path that starts with ``//`` for the address of a server, so only
    one slash is kept.  It stores strings as CLOB, which it cannot compare, so filters
    are kept out of its queries.
    """
    path = re.sub("^file:/+", "/", folder)
    return Warehouse(
        f"jdbc:derby:{path}/warehouse;create=true",
        {"driver": DERBY_DRIVER, "pushDownPredicate": "false"},
    )


def jdbc_warehouse(url: str, user: str | None = None, password: str | None = None, driver: str | None = None) -> Warehouse:
    """The warehouse at a JDBC URL, PostgreSQL unless another driver is named."""
    props = {"driver": driver or POSTGRES_DRIVER}
    if user:
        props |= {"user": user, "password": password or ""}
    if url.startswith("jdbc:postgresql:"):
        props["stringtype"] = "unspecified"
    return Warehouse(url, props)


def session_warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse named in the session settings, else the embedded one."""
    url = spark.conf.get(URL_CONF, None)
    if url:
        settings = [spark.conf.get(conf, None) for conf in (USER_CONF, PASSWORD_CONF, DRIVER_CONF)]
        return jdbc_warehouse(url, *settings)
    # ``local-cluster`` runs its executors in processes of their own, as any cluster does.
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError(f"set {URL_CONF} to the warehouse's JDBC URL")
    # Embedded Derby admits one JVM per database, so each application gets its own.
    app = spark.sparkContext.applicationId
    return embedded_warehouse(f"{checkpoint_root(spark)}/marketlens/warehouse-{app}")
