"""Named tables that are built lazily on first access."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]


class LazyTables(Mapping[str, DataFrame]):
    """Thread-safe mapping that builds each table once, on first access.

    A job that writes its outputs concurrently therefore also builds them concurrently: each output blocks only on the
    intermediate tables it depends on, and unused tables are never computed.
    """

    def __init__(self, **builders: Callable[[], DataFrame]):
        self._builders, self._built = builders, {}
        self._locks = {name: Lock() for name in builders}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._built:
                self._built[name] = self._builders[name]()
            return self._built[name]

    def __contains__(self, name: object) -> bool:
        return name in self._builders

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)

    def __or__(self, other: Tables) -> "LazyTables":
        return LazyTables(
            **{
                name: partial(tables.__getitem__, name)
                for tables in (self, other)
                for name in tables
            }
        )

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> "LazyTables":
        """Return a new mapping that lazily applies ``transform`` to every table."""
        return LazyTables(
            **{
                name: partial(lambda table_name: transform(self[table_name]), name)
                for name in self
            }
        )

    def without(self, *names: str) -> "LazyTables":
        """Return a new lazy mapping that excludes the named tables."""
        return LazyTables(
            **{
                name: partial(self.__getitem__, name)
                for name in self
                if name not in names
            }
        )
