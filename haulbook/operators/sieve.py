"""Semi and anti joins of a Parquet table against a large key set, without shuffling the table.

Only the key columns are joined. Matches are recorded in a bitmap with one bit per row of each file, which stays
small enough to broadcast even when the keys are far too large.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from haulbook.functions.aggregates import aggregate
from haulbook.operators.joins import Lookup, lookup_all
from haulbook.operators.screen import (
    BITMAP_WEIGHT,
    WORDS_PER_BLOCK,
    semi_join,
    pack_bitmap_blocks,
)
from haulbook.operators.sizing import fits_broadcast
from haulbook.sources.scratch import materialize

_BLOCK = f"_place div {64 * WORDS_PER_BLOCK} AS _block"
_WORD = f"int(_place div 64 % {WORDS_PER_BLOCK})"
_BIT = "shiftleft(1L, int(_place % 64))"


@dataclass(frozen=True, eq=False)
class KeyMatchSplitter:
    """Splits `rows`, a Parquet scan, by whether each row matches a row of `keys` on all its columns.

    Duplicate keys are allowed on both sides. See `lookup` for `null_safe` and `spread_by`.
    """

    rows: DataFrame
    keys: DataFrame
    null_safe: bool = False
    spread_by: str | None = None

    def matching(self) -> DataFrame:
        return self._part("left_semi")

    def others(self) -> DataFrame:
        return self._part("left_anti")

    def _part(self, how: str) -> DataFrame:
        if (
            fits_broadcast(self._keys)
            or fits_broadcast(self.rows)
            or not fits_broadcast(self._hits, BITMAP_WEIGHT)
        ):
            return self._by_key(self.rows, how, self.spread_by)
        is_match = expr(
            f"_file = _hit_file AND _block = _hit_block AND (_words[{_WORD}] & {_BIT}) != 0"
        )
        return (
            self._placed.selectExpr("*", _BLOCK)
            .join(broadcast(self._hits), is_match, how)
            .select(self.rows.columns)
        )

    def _by_key(self, df: DataFrame, how: str, spread_by: str | None) -> DataFrame:
        return lookup_all(
            df,
            [Lookup(self._keys, self.keys.columns, how, null_safe=self.null_safe)],
            spread_by,
        )

    @cached_property
    def _keys(self) -> DataFrame:
        return Lookup(self.keys, self.keys.columns).measured().table

    @property
    def _placed(self) -> DataFrame:
        return self.rows.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.row_index AS _place"
        )

    @cached_property
    def _hits(self) -> DataFrame:
        key_positions = self._placed.select(*self.keys.columns, "_file", "_place")
        matches = semi_join(
            key_positions, self._keys, self.spread_by and "_place", self.null_safe
        )
        words = aggregate(
            matches, ["_file", _BLOCK, f"{_WORD} AS _word"], f"bit_or({_BIT}) AS _bits"
        )
        blocks = pack_bitmap_blocks(words, "_file", "_block")
        return materialize(
            blocks.selectExpr("_file AS _hit_file", "_block AS _hit_block", "_words")
        )
