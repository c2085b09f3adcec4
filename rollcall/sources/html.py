"""Tables of HTML documents as long-form cells.

Each document is parsed in a Python task with the standard library's
html.parser (no extra packages on executors). Tables are counted in document
order, nested ones included; colspan and rowspan are expanded so every grid
position gets its own row. Everything downstream (header detection, pivots)
is Spark SQL over the cells.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

CELLS_SCHEMA = "path string, table_no int, row_no int, col_no int, is_header boolean, text string"


def _span(attrs, name: str) -> int:
    for key, value in attrs:
        if key == name:
            try:
                return max(1, int(str(value).strip()))
            except ValueError:
                return 1
    return 1


class _TableState:
    def __init__(self, number: int):
        self.number = number
        self.row = -1
        self.cursor = 0
        self.taken: set[tuple[int, int]] = set()
        self.cell = None


class CellParser(HTMLParser):
    """Collects (table_no, row_no, col_no, is_header, text) for every cell."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.out: list[tuple[int, int, int, bool, str]] = []
        self.tables: list[_TableState] = []
        self.count = 0

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append(_TableState(self.count))
            self.count += 1
        elif not self.tables:
            return
        elif tag == "tr":
            t = self.tables[-1]
            self._close_cell(t)
            t.row += 1
            t.cursor = 0
        elif tag in ("td", "th"):
            t = self.tables[-1]
            self._close_cell(t)
            if t.row < 0:
                t.row, t.cursor = 0, 0
            t.cell = {"th": tag == "th", "text": [], "cols": _span(attrs, "colspan"), "rows": _span(attrs, "rowspan")}
        elif tag == "br":
            self.handle_data("\n")

    def handle_endtag(self, tag):
        if not self.tables:
            return
        t = self.tables[-1]
        if tag in ("td", "th", "tr"):
            self._close_cell(t)
        elif tag == "table":
            self._close_cell(t)
            self.tables.pop()

    def handle_data(self, data):
        if self.tables and self.tables[-1].cell is not None:
            self.tables[-1].cell["text"].append(data)

    def _close_cell(self, t: _TableState):
        cell = t.cell
        if cell is None:
            return
        t.cell = None
        col = t.cursor
        while (t.row, col) in t.taken:
            col += 1
        text = "".join(cell["text"]).strip()
        for r in range(t.row, t.row + cell["rows"]):
            for c in range(col, col + cell["cols"]):
                if (r, c) in t.taken:
                    continue
                t.taken.add((r, c))
                self.out.append((t.number, r, c, cell["th"], text))
        t.cursor = col + cell["cols"]

    def close(self):
        super().close()
        while self.tables:
            self._close_cell(self.tables.pop())


def table_cells_of(html: str) -> list[tuple[int, int, int, bool, str]]:
    parser = CellParser()
    parser.feed(html)
    parser.close()
    return parser.out


def _cells_batches(batches):
    for pdf in batches:
        cols = {"path": [], "table_no": [], "row_no": [], "col_no": [], "is_header": [], "text": []}
        for path, content in zip(pdf["path"], pdf["content"]):
            if content is None:
                continue
            for table_no, row_no, col_no, is_header, text in table_cells_of(content):
                cols["path"].append(path)
                cols["table_no"].append(table_no)
                cols["row_no"].append(row_no)
                cols["col_no"].append(col_no)
                cols["is_header"].append(is_header)
                cols["text"].append(text)
        if cols["path"]:
            yield pd.DataFrame(cols)


def html_table_cells(files: DataFrame) -> DataFrame:
    """(path, table_no, row_no, col_no, is_header, text) of every table cell."""
    return files.select("path", "content").repartition("path").mapInPandas(_cells_batches, CELLS_SCHEMA)
