"""Fill-in-the-middle (FIM): move the middle of each text to its end to train infilling (Bavarian et al. 2022).

A batch of texts is a single byte array, and all bytes in a prefix, middle or suffix shift by the same amount.
The change in shift is recorded at each split point, so a cumulative sum gives every byte's output position.
Scattering to those positions builds the outputs, and gathering from them restores the original texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, conv, lit, sha2, substring

from metercast.llm.documents import pack_other_columns
from metercast.llm.ragged import (
    flatten_strings,
    sizes_to_offsets,
    to_string_array,
    to_struct_array,
)
from metercast.llm.words import apply_text_udf

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = FORMS = ("plain", "psm", "spm")
LINES, CHARACTERS = "lines", "characters"

# Output slots of the prefix, middle and suffix for each format in FORMS.
_SEGMENT_ORDERS = np.array([[0, 1, 2], [0, 2, 1], [1, 2, 0]])
_WINDOW_BYTES = 1 << 18
_RESULT_FIELDS = {
    "text": "string",
    "form": "string",
    "n_units": "long",
    "prefix_chars": "long",
    "middle_chars": "long",
}


def _iter_permuted_positions(
    starts: np.ndarray, permuted_starts: np.ndarray, size: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield, per window, the positions of ``size`` bytes after segments move from ``starts`` to ``permuted_starts``."""
    shift_deltas = np.diff(permuted_starts - starts, prepend=0)
    last_position = -1
    for window_start in range(0, size, _WINDOW_BYTES):
        steps = np.ones(min(_WINDOW_BYTES, size - window_start), np.int64)
        in_window = slice(
            *starts.searchsorted([window_start, window_start + len(steps)])
        )
        np.add.at(steps, starts[in_window] - window_start, shift_deltas[in_window])
        positions = last_position + np.cumsum(steps)
        last_position = positions[-1]
        yield slice(window_start, window_start + len(steps)), positions


def _find_marker_positions(
    data: np.ndarray, offsets: np.ndarray, marker: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and batch byte offset of each occurrence of ``marker``."""
    positions = np.flatnonzero(data[: max(len(data) - len(marker) + 1, 0)] == marker[0])
    for step, byte in enumerate(marker[1:], 1):
        positions = positions[data[positions + step] == byte]
    text_indices = offsets.searchsorted(positions, "right") - 1
    in_bounds = positions + len(marker) <= offsets[text_indices + 1]
    return text_indices[in_bounds], positions[in_bounds]


@dataclass(frozen=True)
class FimConfig:
    """Configuration for the FIM transformation.

    ``rate_percent`` of texts are transformed, and ``spm_percent`` of those put the suffix first. Texts are split at
    ``unit`` boundaries (lines or characters). ``markers`` precede the prefix, middle and suffix, and must not overlap.
    """

    seed: int = 7
    rate_percent: int = 100
    spm_percent: int = 50
    unit: str = LINES
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in (LINES, CHARACTERS):
            raise ValueError(
                f"Texts are cut between {LINES} or {CHARACTERS}, not {self.unit}."
            )
        for (i, left), (j, right) in product(enumerate(self.markers), repeat=2):
            if (i != j and left in right) or any(
                right.startswith(left[start:]) for start in range(1, len(left))
            ):
                raise ValueError(
                    f"The markers {left!r} and {right!r} overlap, so outputs could not be read back."
                )

    def lots(self) -> Column:
        """Derive four pseudorandom values from only the seed and ``doc_id``: two for split points, two for the format."""
        digest = sha2(
            concat_ws("", lit(f"{self.seed}:"), col("doc_id").cast("string")), 256
        )
        return array(
            *[
                conv(substring(digest, 8 * n + 1, 8), 16, 10).cast("long")
                for n in range(4)
            ]
        )

    def _unit_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all unit boundaries in the batch."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.unit == LINES:
            is_boundary[1:] = data == ord("\n")
        else:
            is_boundary[:-1] = data & 0xC0 != 0x80
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def rearrange(self, texts: pa.Array, random_values: pa.Array) -> pa.StructArray:
        """Compute the :func:`apply_fim` fields for a batch of texts, using the random values from :meth:`lots`."""
        (data, offsets), draws = flatten_strings(
            texts
        ), random_values.flatten().to_numpy().reshape(-1, 4)
        markers = [marker.encode() for marker in self.markers]
        boundaries = self._unit_bounds(data, offsets)
        unit_offsets = boundaries.searchsorted(offsets)
        n_units = np.diff(unit_offsets)
        split_points = boundaries[
            unit_offsets[:-1, None] + np.sort(draws[:, :2] % (n_units[:, None] + 1))
        ]
        starts = np.column_stack([offsets[:-1], split_points]).ravel()
        sizes = np.diff(starts, append=len(data)).reshape(-1, 3)

        is_fim = (n_units > 0) & (draws[:, 2] % 100 < self.rate_percent)
        for marker in markers:
            is_fim[_find_marker_positions(data, offsets, marker)[0]] = False
        forms = is_fim * (1 + (draws[:, 3] % 100 < self.spm_percent))

        slots = 3 * np.arange(len(texts))[:, None] + _SEGMENT_ORDERS[forms]
        slot_sizes = np.empty(slots.size, np.int64)
        slot_sizes[slots] = sizes + np.outer(
            is_fim, [len(marker) for marker in markers]
        )
        slot_offsets = sizes_to_offsets(slot_sizes)
        output = np.empty(slot_offsets[-1], np.uint8)
        for window, positions in _iter_permuted_positions(
            starts, (slot_offsets[slots + 1] - sizes).ravel(), len(data)
        ):
            output[positions] = data[window]
        for marker_slots, marker in zip(slots[is_fim].T, markers):
            output[slot_offsets[marker_slots, None] + np.arange(len(marker))] = list(
                marker
            )

        char_counts = (
            pc.utf8_length(to_string_array(data, sizes_to_offsets(sizes.ravel())))
            .to_numpy()
            .astype(np.int64)
        )
        return to_struct_array(
            text=to_string_array(output, slot_offsets[::3]),
            form=pa.array(FORMS).take(forms),
            n_units=n_units,
            prefix_chars=pa.array(char_counts[0::3], mask=~is_fim),
            middle_chars=pa.array(char_counts[1::3], mask=~is_fim),
        )

    def restore(self, outputs: pa.Array, form_names: pa.Array) -> pa.Array:
        """Invert :meth:`rearrange`, returning null for outputs that do not match their declared format."""
        data, offsets = flatten_strings(outputs)
        form_indices = pc.index_in(form_names, pa.array(FORMS))
        forms = form_indices.fill_null(0).to_numpy()
        row_indices = np.arange(len(outputs))[:, None]
        markers = [marker.encode() for marker in self.markers]
        is_fim = forms > 0

        # Treat a plain text as a single prefix. In FIM texts, each segment extends from its marker to the next.
        marker_offsets = np.column_stack([offsets[:-1], offsets[1:], offsets[1:]])
        is_valid = np.asarray(form_indices.is_valid()).copy()
        for segment, marker in enumerate(markers):
            text_indices, positions = _find_marker_positions(data, offsets, marker)
            marker_offsets[text_indices[is_fim[text_indices]], segment] = positions[
                is_fim[text_indices]
            ]
            is_valid &= ~is_fim | (
                np.bincount(text_indices, minlength=len(outputs)) == 1
            )
        slot_offsets = np.repeat(offsets[1:, None], 4, axis=1)
        slot_offsets[row_indices, _SEGMENT_ORDERS[forms]] = marker_offsets
        is_valid &= (slot_offsets[:, 0] == offsets[:-1]) & (
            np.diff(slot_offsets) >= 0
        ).all(axis=1)

        permuted_starts = marker_offsets + np.outer(
            is_fim, [len(marker) for marker in markers]
        )
        starts = sizes_to_offsets(
            (
                (
                    slot_offsets[row_indices, _SEGMENT_ORDERS[forms] + 1]
                    - permuted_starts
                )
                * is_valid[:, None]
            ).ravel()
        )
        restored = np.empty(starts[-1], np.uint8)
        for window, positions in _iter_permuted_positions(
            starts[:-1], permuted_starts.ravel(), len(restored)
        ):
            restored[window] = data[positions]
        return pc.if_else(is_valid, to_string_array(restored, starts[::3]), None)


def apply_fim(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Apply FIM to ``text``, and add or replace ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    Each text is split at two points derived from the seed and ``doc_id``. The ``psm`` format emits prefix, suffix and
    middle, each preceded by its marker; ``spm`` emits suffix, prefix and middle. A text stays ``plain``, with both
    lengths null, if it is not sampled, is empty, or already contains a marker. No shuffle is required.

    Null text is treated as empty. Rows with the same ID, including null, get the same random values. Equal split points
    give an empty middle. Returns one row per input row, including duplicates. Other columns pass through unchanged,
    including nulls. Texts are never truncated, and memory use is a few times the text size.
    """
    return_type = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items()
    )
    transformed = apply_text_udf(
        config.rearrange, return_type, beside=[config.lots()]
    ).alias("moved")
    return docs.select(
        pack_other_columns(docs, list(_RESULT_FIELDS)), transformed
    ).select("row.*", "moved.*")


def invert_fim(fim_docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Undo :func:`apply_fim` on ``text``, using only that column and ``form``.

    The text becomes null if ``form`` is null or unknown, or if its markers are missing, repeated or out of order.
    """
    return fim_docs.withColumn(
        "text", apply_text_udf(config.restore, "string", beside=[col("form")])
    )
