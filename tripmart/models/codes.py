"""Trip payment and rate codes, with their lookup and dimension tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when, zeroifnull

from tripmart.functions.keys import surrogate_key
from tripmart.operators.joins import union_all
from tripmart.sources.literals import literal_table
from tripmart.storage.warehouse import Table, Warehouse


@dataclass(frozen=True)
class CodeSet:
    """The built-in codes for one column, used when no lookup or dimension is provided.

    The codes are constants, so keys are assigned with a ``CASE`` expression instead of a join.
    A null or unrecognized code maps to null, never to the code -1.
    """

    name: str
    subject: str
    column: str
    labels: Mapping[int, str] = field(compare=False)

    @property
    def key_column(self) -> str:
        return f"{self.subject}_sk"

    @property
    def lookup_table(self) -> Table:
        return Table(
            f"{self.subject}_lookup", {self.column: "int", "description": "string"}
        )

    @property
    def dimension_table(self) -> Table:
        return Table(
            f"dim_{self.subject}",
            {self.key_column: "string", **self.lookup_table.columns},
        )

    def lookup(self, spark: SparkSession) -> DataFrame:
        """Return one row per code, with its description."""
        return literal_table(spark, self.lookup_table.columns, self.labels.items())

    def dimension(self, lookup: DataFrame) -> DataFrame:
        """Build the dimension by adding a surrogate key to each lookup row."""
        key = surrogate_key({self.column: "int"})
        return lookup.select(key.alias(self.key_column), self.column, "description")

    def listed_code(self) -> Column:
        """Return the trip's code if it is in this code set, otherwise null."""
        codes = ", ".join(map(str, self.labels))
        return expr(f"if({self.column} IN ({codes}), {self.column}, NULL)")

    def key(self) -> Column:
        """Map a trip's code to its surrogate key in the dimension."""
        return _build_case_expression(
            self.column, {code: key_expression(code) for code in self.labels}
        )

    def key_description(self) -> Column:
        """Map a fact row's surrogate key to its description."""
        labels = {
            key_expression(code): repr(label) for code, label in self.labels.items()
        }
        return _build_case_expression(self.key_column, labels)


def key_expression(code: int) -> str:
    """Return the SQL expression for a code's surrogate key, which Spark constant-folds."""
    return f"md5('{code}')"


def _build_case_expression(column: str, results: Mapping[int | str, str]) -> Column:
    cases = " ".join(f"WHEN {value} THEN {result}" for value, result in results.items())
    return expr(f"CASE {column} {cases} END")


# Payment codes recorded by the meter, and their labels.
PAYMENT = CodeSet(
    name="payment",
    subject="payment_type",
    column="payment_type",
    labels={
        -1: "Unknown/Null",
        0: "Unspecified",
        1: "Credit Card",
        2: "Cash",
        3: "No Charge",
        4: "Dispute",
        5: "Unknown",
        6: "Voided Trip",
    },
)
CARD_PAYMENT = 1

# Rate codes recorded by the meter, and their labels.
RATE = CodeSet(
    name="rate",
    subject="ratecode",
    column="ratecode_id",
    labels={
        -1: "Unknown/Null",
        1: "Standard rate",
        2: "JFK",
        3: "Newark",
        4: "Nassau or Westchester",
        5: "Negotiated fare",
        6: "Group ride",
        99: "Other/Unspecified",
    },
)
AIRPORT_RATE = 2

CODE_SETS = (PAYMENT, RATE)


def read_code_dimensions(warehouse: Warehouse) -> dict[CodeSet, DataFrame]:
    """Read the code dimensions that exist in the warehouse."""
    tables = {code_set: code_set.dimension_table for code_set in CODE_SETS}
    return {
        c: warehouse.read(table)
        for c, table in tables.items()
        if warehouse.location(table)
    }


def count_code_usage(
    dimension: DataFrame, staged: DataFrame, code_set: CodeSet
) -> DataFrame:
    """Add a trip count to each code in the dimension."""
    usage = staged.groupBy(code_set.listed_code().alias(code_set.column)).count()
    joined = dimension.join(usage, code_set.column, "left")
    return joined.select(*dimension.columns, zeroifnull("count").alias("trips"))


def extend_lookups(extra_codes: DataFrame) -> DataFrame:
    """Add ``(code_set, code, description)`` rows to the built-in lookups, one row per code.

    Built-in descriptions take precedence. Duplicate extra codes use the minimum description.
    """
    built_in = union_all(
        code_set.lookup(extra_codes.sparkSession)
        .toDF("code", "built_in")
        .withColumn("code_set", lit(code_set.name))
        for code_set in CODE_SETS
    )
    added = extra_codes.filter(isnotnull("code")).groupBy("code_set", "code")
    added = added.agg(F.min("description").alias("added"))
    return built_in.join(added, ["code_set", "code"], "full_outer").select(
        "code_set",
        "code",
        coalesce("built_in", "added").alias("description"),
        when(isnotnull("built_in"), "base").otherwise("extra").alias("origin"),
    )


def count_lookup_usage(lookups: DataFrame, staged: DataFrame) -> DataFrame:
    """Add the number of matching trips to each row returned by `extend_lookups`."""
    combinations = staged.groupBy(
        *(col(c.column).alias(c.name) for c in CODE_SETS)
    ).count()
    usage = (
        combinations.unpivot(
            "count", [code_set.name for code_set in CODE_SETS], "code_set", "code"
        )
        .groupBy("code_set", "code")
        .agg(F.sum("count").alias("trips"))
    )
    return lookups.join(usage, ["code_set", "code"], "left").fillna(0, "trips")
