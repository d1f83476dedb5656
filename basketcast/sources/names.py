"""Patterns for file names that contain a batch number."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    substring,
    when,
)

MAX_DIGITS = 9


@dataclass(frozen=True)
class NumberedNamePattern:
    """A file name pattern of exactly ``prefix``, one to nine digits and ``suffix``. Any other name is invalid."""

    prefix: str
    suffix: str

    @property
    def glob(self) -> str:
        """A glob that matches every valid name, but may also match some invalid ones."""
        return f"{self.prefix}[0-9]*{self.suffix}"

    def format(self, number: int) -> str:
        return f"{self.prefix}{number}{self.suffix}"

    def spellings(self, number: int) -> list[str]:
        """Return every file name for ``number``, with and without zero padding, for use in a pushdown filter."""
        return [
            f"{self.prefix}{number:0{width}d}{self.suffix}"
            for width in range(len(str(number)), MAX_DIGITS + 1)
        ]

    def parse(self, name: str) -> int | None:
        """Return the batch number in a file name, or None if the name is invalid."""
        match = re.fullmatch(
            f"{re.escape(self.prefix)}([0-9]{{1,{MAX_DIGITS}}}){re.escape(self.suffix)}",
            name,
        )
        return int(match[1]) if match else None

    def fits(self, name: Column) -> Column:
        """Check whether the name matches the pattern. This runs on every order line, so it avoids a slow regex."""
        n_digits = octet_length(name) - len(self.prefix + self.suffix)
        has_valid_structure = (
            name.startswith(self.prefix)
            & name.endswith(self.suffix)
            & n_digits.between(1, MAX_DIGITS)
        )
        return has_valid_structure & (
            ltrim(self._middle(name), lit(string.digits)) == ""
        )

    def number(self, name: Column) -> Column:
        """Extract the batch number from a name already validated by ``fits``."""
        return self._middle(name).try_cast("int")

    def number_or_null(self, name: Column) -> Column:
        return when(self.fits(name), self.number(name))

    def numbered(self, df: DataFrame) -> DataFrame:
        """Keep rows with a valid ``file_name`` and replace that column with the parsed ``batch_no``."""
        name = col("file_name")
        return (
            df.where(self.fits(name))
            .select(self.number(name).alias("batch_no"), "*")
            .drop("file_name")
        )

    def in_path(self, path: Column | str) -> Column:
        """Extract the prefixed name from a path: the file name, or the parent directory name for a part file."""
        return regexp_extract(
            path, rf".*/({re.escape(self.prefix)}[^/]*)(/[^/]*)?\z", 1
        )

    def _middle(self, name: Column) -> Column:
        return substring(
            name,
            len(self.prefix) + 1,
            octet_length(name) - len(self.prefix + self.suffix),
        )


# Name patterns for the weekly order files and their corresponding prediction files.
BATCH_FILE = NumberedNamePattern("batch_t", ".parquet")
PAIR_FILE = NumberedNamePattern("pares_pred_batch_t", ".csv")
