"""Shuffle large numbers of small records as compressed packets.

A Spark row with a few numeric fields takes about 50 bytes; the same record takes under 10 in a packet.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tallyworks.llm.corpus import task_count
from tallyworks.llm.tasks import run_starts

PACKET_SCHEMA = "box int, kind string, packet binary"
# Above this many partitions, direct routing would split a sender's records into too many small packets.
DIRECT_BOXES = 2048
PARTITIONS_PER_TASK = 32

Fields = list[tuple]


class PacketExchange(NamedTuple):
    """Exchange structured arrays among ``boxes`` logical partitions. ``layouts`` maps each record kind to its fields.

    With many partitions, records are routed through a relay. The fan-out of each sender and relay is then only the
    square root of the partition count, so packets stay large as the corpus grows.
    """

    boxes: int
    layouts: Mapping[str, Fields]

    def send(
        self,
        kind: str,
        sender: int,
        receivers: np.ndarray,
        records: np.ndarray,
        **overrides
    ) -> pa.Table:
        """Pack the fields of ``kind`` into ``PACKET_SCHEMA`` rows, preferring ``overrides`` to ``records``."""
        fields = self.layouts[kind]
        if self.boxes <= DIRECT_BOXES:
            return _pack(kind, cast_records(records, fields, **overrides), receivers)
        fan_out = math.isqrt(self.boxes) + 1
        addressed = cast_records(
            records, _with_receiver(fields), receiver=receivers, **overrides
        )
        return _pack(
            kind,
            addressed,
            sender // fan_out * fan_out + addressed["receiver"] // fan_out,
        )

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Shuffle the packets and group them by destination partition."""
        if self.boxes > DIRECT_BOXES:
            packets = self.by_box(packets).applyInArrow(
                lambda partition: self._relay(partition), PACKET_SCHEMA
            )
        return self.by_box(packets)

    def read(self, kind: str, packets: pa.Table) -> np.ndarray:
        """Unpack one partition's records of the given ``kind``, in no particular order."""
        return _unpack(kind, packets, np.dtype(self.layouts[kind]))

    def keep(self, kind: str, packets: pa.Table) -> pa.Table:
        """Return ``PACKET_SCHEMA`` rows that route a partition's records of ``kind`` back to it in the next shuffle."""
        records = self.read(kind, packets)
        partition_id = get_partition_id(packets) if len(packets) else 0
        return self.send(
            kind, partition_id, np.full(len(records), partition_id), records
        )

    def by_box(self, rows: DataFrame) -> GroupedData:
        num_tasks = max(
            self.boxes // PARTITIONS_PER_TASK, task_count(rows.sparkSession)
        )
        return rows.repartition(num_tasks, "box").groupBy("box")

    def _relay(self, packets: pa.Table) -> pa.Table:
        forwarded = []
        for kind, fields in self.layouts.items():
            records = _unpack(kind, packets, np.dtype(_with_receiver(fields)))
            forwarded.append(
                _pack(kind, cast_records(records, fields), records["receiver"])
            )
        return pa.concat_tables(forwarded)


def get_partition_id(rows: pa.Table) -> int:
    return rows["box"][0].as_py()


def cast_records(
    records: np.ndarray, fields: Fields, **values: np.ndarray | int
) -> np.ndarray:
    """Cast ``records`` to ``fields``, using ``values`` where given. Integers that overflow keep their low bits."""
    result = np.empty(len(records), fields)
    for name in result.dtype.names:
        result[name] = values[name] if name in values else records[name]
    return result


def _with_receiver(fields: Fields) -> Fields:
    return [*fields, ("receiver", "<i4")]


def _pack(kind: str, records: np.ndarray, partition_ids: np.ndarray) -> pa.Table:
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    starts = run_starts(partition_ids[order])
    compressor = zstandard.ZstdCompressor()
    packets = [
        _compress_records(records.take(indices), compressor)
        for indices in np.split(order, starts)[1:]
    ]
    columns = [
        partition_ids[order[starts]].astype(np.int32),
        pa.repeat(kind, len(starts)),
        pa.array(packets, pa.binary()),
    ]
    return pa.table(columns, ["box", "kind", "packet"])


def _unpack(kind: str, packets: pa.Table, layout: np.dtype) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    chunks = [np.empty((0, layout.itemsize), np.uint8)]
    for packet in packets["packet"].filter(pc.equal(packets["kind"], kind)):
        payload = np.frombuffer(decompressor.decompress(packet.as_buffer()), np.uint8)
        count = len(payload) // layout.itemsize
        chunks.append(np.empty((count, layout.itemsize), np.uint8))
        for field, start in layout.fields.values():
            field_bytes = payload[count * start : count * (start + field.itemsize)]
            chunks[-1][:, start : start + field.itemsize] = field_bytes.reshape(
                count, -1, order=_memory_order(field)
            )
    return np.concatenate(chunks).view(layout).ravel()


def _compress_records(
    records: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress each field as a separate block, so the entropy coding fits that field's values."""
    matrix = records.view(np.uint8).reshape(len(records), -1)
    stream = compressor.compressobj(records.nbytes)
    blocks = []
    for field, start in records.dtype.fields.values():
        blocks.append(
            stream.compress(
                matrix[:, start : start + field.itemsize].tobytes(_memory_order(field))
            )
        )
        blocks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join(blocks) + stream.flush()


def _memory_order(field: np.dtype) -> str:
    """Return the memory order that compresses best: byte-shuffled for numbers, unchanged for text."""
    return "C" if field.shape else "F"
