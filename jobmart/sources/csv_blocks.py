"""Assemble the lines of a CSV file block into records within a Spark task."""

from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Single-line patterns for the CSV dialect of :mod:`jobmart.sources.csv_text`, written for RE2 to match in one pass.
_QUOTED_TEXT = '(?:[^"]|"")*'
_AFTER_OPENING_QUOTE = f'{_QUOTED_TEXT}"(?:[^",][^,]*)?'
_UNCLOSED_QUOTE = f'(?:(?:"{_AFTER_OPENING_QUOTE}|[^",][^,]*)?,)*"{_QUOTED_TEXT}'
# Match a line that ends inside quotes: the first pattern if it starts outside quotes, the second if it starts inside.
_ENDS_IN_QUOTES_PATTERNS = (
    f"^{_UNCLOSED_QUOTE}$",
    f"^(?:{_QUOTED_TEXT}|{_AFTER_OPENING_QUOTE},{_UNCLOSED_QUOTE})$",
)


class RecordJoiner:
    """Join consecutive lines into multiline records wherever a line break falls inside a quoted field.

    ``partial_record`` is the incomplete record preceding the first line, or ``None`` if that line starts a new record.
    """

    def __init__(self, partial_record: bytes | None):
        self._held = [] if partial_record is None else [pa.array([partial_record])]

    @property
    def unfinished(self) -> bytes | None:
        """The buffered incomplete record, if any."""
        return (
            b"\n".join(line for lines in self._held for line in lines.to_pylist())
            if self._held
            else None
        )

    def add(self, lines: pa.Array) -> pa.Array:
        """Consume lines and return the completed records without terminators, skipping empty lines between records."""
        line_matches = zip(
            *(
                pc.match_substring_regex(lines, pattern).to_pylist()
                for pattern in _ENDS_IN_QUOTES_PATTERNS
            ),
            strict=True,
        )
        quote_states = accumulate(
            line_matches,
            lambda in_quotes, matches: matches[in_quotes],
            initial=bool(self._held),
        )
        record_ends = 1 + np.flatnonzero(~np.fromiter(quote_states, bool)[1:])
        if not len(record_ends):
            self._held.append(lines)
            return lines[:0]

        record_lines = pa.concat_arrays([*self._held, lines[: record_ends[-1]]])
        self._held = [lines[record_ends[-1] :]] if record_ends[-1] < len(lines) else []
        offsets = np.append(0, record_ends + len(record_lines) - record_ends[-1])
        records = pc.binary_join(pa.ListArray.from_arrays(offsets, record_lines), b"\n")
        records = pc.if_else(
            pc.ends_with(records, "\r"),
            pc.binary_replace_slice(records, -1, 2**31 - 1, b""),
            records,
        )
        return records.filter(pc.not_equal(records, b""))


def group_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a task's rows by ``block``. Relies on Spark delivering each block's lines contiguously and in order."""
    batch_slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["block"]).run_ends.to_pylist()]
        )
    )
    return groupby(batch_slices, lambda batch_slice: batch_slice["block"][0].as_py())
