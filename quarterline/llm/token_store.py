"""Store token ids as raw binary shards, with a minimal perfect hash index on document id.

A store is a folder on any file system accessible to PyArrow and all executors:

- `ids-<first doc_id>.bin`: raw little-endian token ids, with documents sorted by `doc_id`.
  Token ids are 16-bit if the vocabulary fits, and 32-bit otherwise.
- `index-<part>.bin`: n pilots followed by n slots, for the n keys that hash to this partition. A
  key's pilot determines its slot, which holds the key's fingerprint and the location of its token
  ids. This is the "hash and displace" scheme (Belazzougui, Botelho and Dietzfelbinger, 2009).
- `shards/`: a Parquet table with the number of token ids preceding each shard.
- `store.json`: the token id width and the number of index partitions. Written last.

Looking up a document takes three range reads, regardless of store size. Files are renamed into
place only once complete, and writes are idempotent: a retried task produces the same bytes.
"""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, shiftright

from quarterline.llm.arrays import Ragged, find_run_starts, mix64, batch_by_size, slices
from quarterline.llm.corpus import (
    get_document_texts,
    read_corpus_table,
    resolve_tokenizer_path,
)
from quarterline.llm.steps import (
    materialise,
    get_shuffle_partitions,
    repartition_for_compute,
)
from quarterline.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from quarterline.operators.ordering import rank_distinct_values
from quarterline.sources.files import glob, create_scratch_folder

KEYS_PER_PART = 1_000_000
IDS_PER_SHARD = 1 << 28

_PILOT_DTYPE = np.dtype("<i4")
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<u4"), ("length", "<u4")]
)
_LOCATION_COLUMNS = ("shard", "offset", "length")
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, length long"


def _hash_with_pilots(
    fingerprints: np.ndarray, pilots: np.ndarray | int, n_keys: int
) -> np.ndarray:
    """Hash each key to a position, using its pilot as the seed. Pilot 0 gives the key's bucket."""
    salt = (np.atleast_1d(pilots) + 1).astype(np.uint64) * 0x9E3779B97F4A7C15
    return (mix64(fingerprints ^ salt) % n_keys).astype(np.int64)


def _resolve_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return each key's slot. A negative pilot directly encodes the slot of a single-key bucket."""
    return np.where(
        pilots < 0, ~pilots, _hash_with_pilots(fingerprints, pilots, n_keys)
    )


def build_perfect_hash(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map n distinct keys to n distinct slots, returning each bucket's pilot and each key's slot.

    The largest buckets are placed first, while most slots are free. Each candidate pilot is tested
    on all pending buckets of the same size at once and assigned to those with no collisions.
    """
    n_keys = len(fingerprints)
    buckets = _hash_with_pilots(fingerprints, 0, n_keys)
    by_bucket = np.argsort(buckets)
    bucket_sizes = np.bincount(buckets)[buckets[by_bucket]]
    pilots = np.zeros(n_keys, _PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = by_bucket[bucket_sizes == bucket_size].reshape(-1, bucket_size)
        pilot = 0
        while len(pending):
            pilot += 1
            slots = _hash_with_pilots(fingerprints[pending], pilot, n_keys)
            _, inverse, counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = (
                (counts[inverse.reshape(slots.shape)] == 1) & ~occupied[slots]
            ).all(axis=1)
            (
                pilots[buckets[pending[collision_free, 0]]],
                occupied[slots[collision_free]],
            ) = (pilot, True)
            pending = pending[~collision_free]
    pilots[buckets[by_bucket[bucket_sizes == 1]]] = ~np.flatnonzero(~occupied)
    return pilots, _resolve_slots(fingerprints, pilots[buckets], n_keys)


@contextmanager
def _create_file_atomically(folder: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, path = FileSystem.from_uri(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, f"{path}/{name}")


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(folder)
    return file_system.open_input_file(f"{path}/{name}")


@dataclass(frozen=True)
class TokenStore:
    """A fully written store. Use `get` for point lookups without Spark, `read` for bulk reads."""

    folder: str
    id_bytes: int
    n_parts: int

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store in `folder`, which must be an absolute path or a URI."""
        with _open_input_file(folder, "store.json") as file:
            return cls(folder, **json.loads(file.read()))

    def _index(self, partition_id: int) -> pa.NativeFile:
        """Open an index partition. An empty partition has no file and yields an empty reader."""
        file_system, path = FileSystem.from_uri(self.folder)
        if (
            file_system.get_file_info(f"{path}/index-{partition_id}.bin").type
            == FileType.NotFound
        ):
            return pa.BufferReader(b"")
        return _open_input_file(self.folder, f"index-{partition_id}.bin")

    def _ids_at(
        self, shard_file: pa.NativeFile, offset: int, length: int
    ) -> np.ndarray:
        content = shard_file.read_at(length * self.id_bytes, offset * self.id_bytes)
        return np.frombuffer(content, f"<u{self.id_bytes}", length)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not stored. Fingerprints are one-to-one,
        so there are no false positives."""
        fingerprint = mix64(np.array([doc_id], np.int64))
        with self._index(int(fingerprint[0]) % self.n_parts) as index:
            n_keys = index.size() // (_PILOT_DTYPE.itemsize + _SLOT_DTYPE.itemsize)
            if not n_keys:
                return None
            bucket = int(_hash_with_pilots(fingerprint, 0, n_keys)[0])
            pilot = np.frombuffer(
                index.read_at(_PILOT_DTYPE.itemsize, bucket * _PILOT_DTYPE.itemsize),
                _PILOT_DTYPE,
            )
            slot = int(_resolve_slots(fingerprint, pilot, n_keys)[0])
            entry = index.read_at(
                _SLOT_DTYPE.itemsize,
                n_keys * _PILOT_DTYPE.itemsize + slot * _SLOT_DTYPE.itemsize,
            )
        stored_fingerprint, shard, offset, length = np.frombuffer(entry, _SLOT_DTYPE)[
            0
        ].item()
        if stored_fingerprint != int(fingerprint[0]):
            return None
        with _open_input_file(self.folder, f"ids-{shard}.bin") as file:
            return self._ids_at(file, offset, length)

    def _by_part(self, df: DataFrame):
        def add_partition_id(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                partition_ids = mix64(batch["doc_id"].to_numpy()) % self.n_parts
                yield batch.append_column("part", pa.array(partition_ids, pa.int64()))

        return df.mapInArrow(
            add_partition_id, f"{df.schema.toDDL()}, part long"
        ).groupBy("part")

    def _write_index(self, locations: pa.Table) -> pa.Table:
        fingerprints = mix64(locations["doc_id"].to_numpy())
        pilots, slot_indices = build_perfect_hash(fingerprints)
        slots = np.zeros(len(slot_indices), _SLOT_DTYPE)
        slots["fingerprint"][slot_indices] = fingerprints
        for name in _LOCATION_COLUMNS:
            slots[name][slot_indices] = locations[name].to_numpy()
        with _create_file_atomically(
            self.folder, f"index-{locations['part'][0]}.bin"
        ) as file:
            file.write(pilots.tobytes() + slots.tobytes())
        return locations.select(["part"])[:1]

    def _locate(self, keys: pa.Table) -> pa.Table:
        with self._index(keys["part"][0].as_py()) as index:
            content = index.read()
        n_keys = len(content) // (_PILOT_DTYPE.itemsize + _SLOT_DTYPE.itemsize)
        doc_ids = keys["doc_id"].to_numpy()[: None if n_keys else 0]
        fingerprints = mix64(doc_ids)
        pilots = np.frombuffer(content, _PILOT_DTYPE, n_keys)[
            _hash_with_pilots(fingerprints, 0, n_keys)
        ]
        slots = np.frombuffer(
            content, _SLOT_DTYPE, n_keys, n_keys * _PILOT_DTYPE.itemsize
        )
        slots = slots[_resolve_slots(fingerprints, pilots, n_keys)]
        locations = {name: slots[name].astype(np.int64) for name in _LOCATION_COLUMNS}
        return pa.table({"doc_id": doc_ids, **locations}).filter(
            slots["fingerprint"] == fingerprints
        )

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_by_size(batch["length"].to_numpy()):
                shards, offsets, lengths = (
                    batch[name][rows].to_numpy() for name in _LOCATION_COLUMNS
                )
                ids = []
                for shard_rows in np.split(
                    np.arange(len(shards)), find_run_starts(shards)[1:]
                ):
                    with _open_input_file(
                        self.folder, f"ids-{shards[shard_rows[0]]}.bin"
                    ) as file:
                        ids += [
                            self._ids_at(file, offsets[row], lengths[row])
                            for row in shard_rows
                        ]
                packed = Ragged.of_lengths(
                    np.concatenate(ids, dtype=TOKEN_ID_DTYPE), lengths
                )
                yield batch[rows].append_column("ids", packed.to_binary())

    def read(self, keys: DataFrame) -> DataFrame:
        """Return one row per distinct `doc_id` in `keys`, skipping those not in the store.

        `start` is the document's global token offset, and `ids` holds its `n_tokens` token ids as
        little-endian 32-bit integers.
        """
        distinct_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        locations = self._by_part(distinct_keys).applyInArrow(
            lambda partition: self._locate(partition), _LOCATION_SCHEMA
        )
        shards = keys.sparkSession.read.parquet(f"{self.folder}/shards")
        located = locations.join(shards, "shard").withColumn(
            "range", shiftright("offset", 20)
        )
        sorted_locations = repartition_for_compute(
            located, "shard", "range"
        ).sortWithinPartitions("shard", "offset")
        loaded = sorted_locations.mapInArrow(
            self._load, f"{located.schema.toDDL()}, ids binary"
        )
        start = col("ids_before") + col("offset")
        n_tokens = col("length").alias("n_tokens")
        return loaded.select("doc_id", start.alias("start"), n_tokens, "ids")


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 1,
    ids_per_shard: int = IDS_PER_SHARD,
) -> TokenStore:
    """Tokenize the documents, append `end_id` to each, and write a new store to an empty folder.

    A null or empty text encodes to just `end_id`, and a document never spans shards. Null and
    duplicate document ids, extra columns and empty tables are handled as elsewhere in this package.
    """
    spark = documents.sparkSession
    if glob(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    if not 0 < ids_per_shard <= 1 << 31:
        raise ValueError("offsets within a shard must fit 32 bits")
    encoder = TextEncoder(spark, tokenizer_path, end_id)
    id_bytes = 2 if encoder.largest_id < 1 << 16 else 4

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_iter = slices(batches)
        for first_batch in batch_iter:
            shard = first_batch["doc_id"][0].as_py()
            n_written = 0
            with _create_file_atomically(folder, f"ids-{shard}.bin") as file:
                for batch in chain([first_batch], batch_iter):
                    ids = encoder.encode(batch["text"])
                    file.write(ids.values.astype(f"<u{id_bytes}"))
                    location_arrays = (
                        np.full(len(batch), shard),
                        n_written + ids.offsets[:-1],
                        ids.lengths,
                    )
                    yield pa.record_batch(
                        [batch["doc_id"], *location_arrays],
                        ["doc_id", *_LOCATION_COLUMNS],
                    )
                    n_written += len(ids.values)
                    if n_written >= ids_per_shard:
                        break

    partitioned = get_document_texts(documents).repartitionByRange(
        get_shuffle_partitions(spark), "doc_id"
    )
    locations = materialise(
        partitioned.sortWithinPartitions("doc_id").mapInArrow(
            write_shards, _LOCATION_SCHEMA
        )
    )
    n_parts = max(
        get_shuffle_partitions(spark), math.ceil(locations.count() / KEYS_PER_PART)
    )
    store = TokenStore(folder, id_bytes, n_parts)
    store._by_part(locations).applyInArrow(
        lambda partition: store._write_index(partition), "part long"
    ).count()

    shard_sizes = locations.groupBy("shard").agg(F.sum("length").alias("n_ids"))
    shards = rank_distinct_values(shard_sizes, [], "shard", col("n_ids"))
    ids_before = col("rows_before").alias("ids_before")
    shards.select("shard", "n_ids", ids_before).write.parquet(f"{folder}/shards")
    with _create_file_atomically(folder, "store.json") as file:
        file.write(json.dumps({"id_bytes": id_bytes, "n_parts": n_parts}).encode())
    return store


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through a token store; return their offsets, lengths and CRCs."""
    documents = read_corpus_table(spark, data_dir, "documents")
    folder = create_scratch_folder(spark, "tokens")
    write_token_store(documents, folder, resolve_tokenizer_path("word_bpe_49k.json"))
    stored = TokenStore.open(folder).read(documents)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))
