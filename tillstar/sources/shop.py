"""Storage-independent access to the shop's input tables."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import INPUT_SCHEMAS, to_ddl

# Cap the micro-batch size so that a failure replays one batch instead of the whole backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30


class Shop:
    """Provides the input tables by name, loading each lazily on first access."""

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self.table = cache(load_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Shop":
        """Create a shop that reads each table from the file or directory ``<data_dir>/<table>.parquet``."""
        return cls(
            spark,
            lambda name: spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
                f"{data_dir}/{name}.parquet"
            ),
        )

    @classmethod
    def streamed_from_folder(cls, spark: SparkSession, data_dir: str) -> "Shop":
        """Create a shop that streams each table from the directory ``<data_dir>/<table>.parquet``."""

        def read_stream(name: str) -> DataFrame:
            reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
            return reader.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
                f"{data_dir}/{name}.parquet"
            )

        return cls(spark, read_stream)

    def with_tables(self, **overrides: DataFrame) -> "Shop":
        """Return a copy of the shop with the given tables overridden."""
        return Shop(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.table(name),
        )

    @property
    def orders(self) -> DataFrame:
        """One row per extracted order; may contain exact duplicates."""
        return self.table("order_dataset")

    @property
    def items(self) -> DataFrame:
        """One row per unit of a product in an order."""
        return self.table("order_item_dataset")

    @property
    def payments(self) -> DataFrame:
        """One row per payment towards an order."""
        return self.table("payment_dataset")

    @property
    def feedback(self) -> DataFrame:
        """One row per feedback form and order; a form can cover several orders."""
        return self.table("feedback_dataset")

    @property
    def users(self) -> DataFrame:
        """One row per address provided by a buyer."""
        return self.table("user_dataset")

    @property
    def sellers(self) -> DataFrame:
        """One row per seller."""
        return self.table("seller_dataset")

    @property
    def products(self) -> DataFrame:
        """One row per product."""
        return self.table("products_dataset")

    @property
    def order_updates(self) -> DataFrame:
        """The CDC feed with the full order row after each change; may contain duplicate or late-arriving events."""
        return self.table("order_updates")

    @property
    def order_export(self) -> DataFrame:
        """A denormalized order-line export with all values as strings."""
        return self.table("order_export")

    @property
    def api_responses(self) -> DataFrame:
        """Saved API responses."""
        return self.table("api_responses")

    @property
    def state_coordinates(self) -> DataFrame:
        """The geographic coordinates of each state."""
        return self.table("state_coordinates")
