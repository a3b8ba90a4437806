"""Arrow IPC file format for token sequences, which a training loop can memory-map for random access.

Each file holds complete documents whose token ids are packed into fixed-length sequences. It consists of
uncompressed record batches and a footer that indexes them. Each row is one sequence:

- `input_ids`: a fixed-size list of 16-bit or 32-bit token ids.
- `attention_mask`: a fixed-size list of booleans, false only for the zero padding in the file's last sequence.
- `documents`: the `doc_id` and `offset` of each document that starts in the sequence. The end token can't serve
  as a delimiter, since the same id may occur within a text.

Every batch except a file's last is full, and `_layout.json` stores each file's token count, so any sequence can
be located without reading the others.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tallydesk.llm.lexicon import counts_to_offsets
from tallydesk.llm.warc_format import resolve_uri

LAYOUT_FILE = "_layout.json"

_MAX_OPEN_FILES = 256
_DOCUMENT_TYPE = pa.struct({"doc_id": pa.int64(), "offset": pa.int32()})

Document = tuple[int | None, bytes]  # (document id, packed token ids)


@dataclass(frozen=True)
class TokenFileLayout:
    id_bytes: int
    sequence_length: int
    sequences_per_batch: int
    tokens_by_file: Sequence[int] = ()

    @classmethod
    def from_json(cls, content: bytes) -> Self:
        return cls(**json.loads(content))

    def to_json(self) -> bytes:
        return json.dumps(asdict(self)).encode()

    @property
    def id_type(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    @property
    def schema(self) -> pa.Schema:
        ids_type, mask_type = (
            pa.list_(value_type, self.sequence_length)
            for value_type in (pa.from_numpy_dtype(self.id_type), pa.bool_())
        )
        return pa.schema(
            {
                "input_ids": ids_type,
                "attention_mask": mask_type,
                "documents": pa.list_(_DOCUMENT_TYPE),
            }
        )


class TokenSequence(NamedTuple):
    """A single sequence. `input_ids` and `attention_mask` are zero-copy views of the file."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    documents: list[dict]


def file_name(number: int) -> str:
    return f"tokens-{number:06d}.arrow"


def write_token_file(
    uri: str, documents: Iterable[Document], layout: TokenFileLayout
) -> int:
    """Write the documents in order, buffering one batch at a time, and return the total token count."""
    file_system, path = resolve_uri(uri)
    n_tokens = 0
    with file_system.open_output_stream(
        path, compression=None
    ) as file, pa.ipc.new_file(file, layout.schema) as writer:
        for batch in _build_batches(documents, layout):
            writer.write_batch(batch)
            n_tokens += batch["attention_mask"].values.true_count
    return n_tokens


def _build_batches(
    documents: Iterable[Document], layout: TokenFileLayout
) -> Iterator[pa.RecordBatch]:
    batch_bytes = layout.sequences_per_batch * layout.sequence_length * layout.id_bytes
    buffer, doc_ids, doc_starts = bytearray(), [], []
    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        doc_starts.append(len(buffer) // layout.id_bytes)
        buffer += ids
        while len(buffer) >= batch_bytes:
            yield _batch(buffer[:batch_bytes], doc_ids, doc_starts, layout)
            del buffer[:batch_bytes]
            doc_ids, doc_starts = [], []
    if buffer:
        yield _batch(buffer, doc_ids, doc_starts, layout)


def _batch(
    buffer: bytearray,
    doc_ids: list[int | None],
    doc_starts: list[int],
    layout: TokenFileLayout,
) -> pa.RecordBatch:
    sequence_length = layout.sequence_length
    ids = np.frombuffer(buffer, layout.id_type)
    padded_ids = np.pad(ids, (0, -len(ids) % sequence_length))
    row_indices, offsets = np.divmod(np.array(doc_starts, np.int64), sequence_length)
    documents = pa.StructArray.from_arrays(
        [pa.array(doc_ids, pa.int64()), offsets.astype(np.int32)], type=_DOCUMENT_TYPE
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(padded_ids, sequence_length),
        pa.FixedSizeListArray.from_arrays(
            np.arange(len(padded_ids)) < len(ids), sequence_length
        ),
        pa.ListArray.from_arrays(
            np.searchsorted(
                row_indices, np.arange(len(padded_ids) // sequence_length + 1)
            ),
            documents,
        ),
    ]
    return pa.record_batch(columns, layout.schema)


class TokenDataset:
    """Random-access dataset over a folder's token sequences. Reads are zero-copy on a locally mounted file system.

    Instances can be pickled for data loader worker processes, each of which memory-maps the files independently.
    """

    def __init__(self, uri: str):
        self._uri = uri
        file_system, self._path = resolve_uri(uri.rstrip("/"))
        self._file_system = (
            fs.LocalFileSystem(use_mmap=True)
            if file_system.type_name == "local"
            else file_system
        )
        with self._file_system.open_input_file(f"{self._path}/{LAYOUT_FILE}") as file:
            self.layout = layout = TokenFileLayout.from_json(file.read())
        self._first_tokens = counts_to_offsets(layout.tokens_by_file)
        self._first_sequences = counts_to_offsets(
            [
                -(-n_tokens // layout.sequence_length)
                for n_tokens in layout.tokens_by_file
            ]
        )
        self._reader = lru_cache(_MAX_OPEN_FILES)(self._open)

    def __reduce__(self) -> tuple[type[Self], tuple[str]]:
        return type(self), (self._uri,)

    def __len__(self) -> int:
        return int(self._first_sequences[-1])

    def __getitem__(self, number: int) -> TokenSequence:
        number = range(len(self))[number]
        file_index = (
            int(np.searchsorted(self._first_sequences, number, side="right")) - 1
        )
        batch_index, row_index = divmod(
            int(number - self._first_sequences[file_index]),
            self.layout.sequences_per_batch,
        )
        ids, mask, documents = (
            column[row_index].values
            for column in self._reader(file_index).get_batch(batch_index).columns
        )
        return TokenSequence(ids.to_numpy(), mask, documents.to_pylist())

    def documents(
        self, file_index: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield a file's documents one batch at a time, as (document ids, global token offsets, token ids)."""
        ids, mask, documents = self._reader(file_index).read_all().columns
        flat_ids = pa.chunked_array([batch.values for batch in ids.chunks])
        docs_by_sequence = documents.combine_chunks()
        doc_ids, offsets = docs_by_sequence.flatten().flatten()
        doc_starts = (
            docs_by_sequence.value_parent_indices().to_numpy()
            * self.layout.sequence_length
            + offsets.to_numpy()
        )
        token_offsets = np.append(
            doc_starts, sum(batch.values.true_count for batch in mask.chunks)
        )
        batch_offsets = np.unique(
            counts_to_offsets([len(batch.values) for batch in documents.chunks])
        )
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            token_ids = flat_ids[token_offsets[start] : token_offsets[end]].to_numpy()
            yield doc_ids[start:end], self._first_tokens[file_index] + token_offsets[
                start : end + 1
            ], token_ids

    def _open(self, file_index: int) -> pa.ipc.RecordBatchFileReader:
        return pa.ipc.open_file(
            self._file_system.open_input_file(f"{self._path}/{file_name(file_index)}")
        )
