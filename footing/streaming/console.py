"""Print DataFrames to the console as text tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame

_PAGE_ROWS = 1000
_CONTROL_CHAR_ESCAPES = {code: repr(chr(code))[1:-1] for code in range(32)}


@dataclass(frozen=True)
class Console:
    """Prints at most ``rows`` rows, truncating cells to ``width``. ``None`` means no limit."""

    rows: int | None = None
    width: int | None = None

    def show(self, df: DataFrame) -> None:
        """Print ``df``, fetching one partition at a time so it need not fit in driver memory."""
        renamed_df = df.toDF(*(f"cell{index}" for index in range(len(df.columns))))
        text_df = renamed_df.select(
            *(renamed_df[name].cast("string") for name in renamed_df.columns)
        )
        row_iter = (
            text_df.toLocalIterator()
            if self.rows is None
            else iter(text_df.take(self.rows))
        )
        num_shown = 0
        while page := list(islice(row_iter, _PAGE_ROWS)):
            _print_table(
                df.columns, [[self._cell(text) for text in row] for row in page]
            )
            num_shown += len(page)
        print(
            f"{num_shown} of {df.count() if num_shown == self.rows else num_shown} rows"
        )

    def _cell(self, text: str | None) -> str:
        cell = "NULL" if text is None else text.translate(_CONTROL_CHAR_ESCAPES)
        if self.width is None or len(cell) <= self.width:
            return cell
        return f"{cell[: self.width - 3]}..." if self.width > 3 else cell[: self.width]


# For jobs that also write their full output to another sink.
PREVIEW_PRINTER = Console(rows=20)

# For queries that return payloads, which can contain hundreds of members.
TRUNCATING_PRINTER = Console(width=20)


def _print_table(header: Sequence[str], body: Sequence[Sequence[str]]) -> None:
    widths = [max(map(len, column)) for column in zip(header, *body, strict=True)]
    border = "+".join(["", *("-" * width for width in widths), ""])
    header_line, *lines = (
        "|".join(["", *map(str.ljust, row, widths), ""]) for row in (header, *body)
    )
    print(border, header_line, border, *lines, border, sep="\n")
