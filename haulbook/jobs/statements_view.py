"""Expose the priced ledger as a SQL view that refreshes when its source tables change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from haulbook.plans.pricing import HOUSE_COMPANIES, PriceBook, statements
from haulbook.sources.database import Database
from haulbook.sources.schemas import DRIVERS, LOADS, PRICE_TABLES
from haulbook.sources.stored import unregister_commit_listener, register_commit_listener


class StatementsView:
    """Registers a database's statement lines as the temporary view `name`.

    The view is not materialized: every read computes prices from the current tables, so an edited rate
    also changes historical lines. Commits by this application are visible to the next `spark.sql` query.
    Commits by other applications are visible to the next query run through the `sql` method.
    """

    def __init__(
        self,
        database: Database,
        name: str = "statements",
        exempt_companies: Sequence[str] = HOUSE_COMPANIES,
    ):
        self.database = database
        self.name = name
        self.exempt_companies = exempt_companies
        self._ledger = database.stored(LOADS)
        self._book_tables = [database.stored(spec) for spec in (DRIVERS, *PRICE_TABLES)]
        self._book = self._read_book()
        self._bind()
        register_commit_listener(
            (database.spark, name), [self._ledger, *self._book_tables], self._follow
        )

    def sql(self, text: str, **parameters: object) -> DataFrame:
        """Refresh the view and run a SQL query. Values are bound to `:name` markers, never interpolated."""
        self._follow()
        return self.database.spark.sql(text, args=parameters)

    def close(self) -> None:
        unregister_commit_listener((self.database.spark, self.name))
        self.database.spark.catalog.dropTempView(self.name)

    def _follow(self) -> None:
        changed_tables = [table for table in self._book_tables if table.refresh()]
        if changed_tables:
            self._book = self._read_book()
        if self._ledger.refresh() or changed_tables:
            self._bind()

    def _read_book(self) -> PriceBook:
        """Load the price book. Hot keys are counted here, so refreshing after a ledger append needs no scan."""
        price_book = PriceBook.of(
            *(table.read() for table in self._book_tables), self.exempt_companies
        )
        return price_book.materialized().salted_for(self._ledger.read())

    def _bind(self) -> None:
        statements(self._ledger.read(), self._book).createOrReplaceTempView(self.name)
