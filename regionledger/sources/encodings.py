"""Bringing delivered text files of unknown encoding to UTF-8.

A file is UTF-8 when all its bytes together are valid UTF-8, else it is GB18030.
Files are read in chunks by the tasks that own them, so their size is no matter,
and a character may be cut at the end of a chunk.  The encoding is decided over
the whole file before anything is written.  A file valid in neither encoding
fails the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionledger.sources.landing import COPY_CHUNK_BYTES, filesystem_of, list_data_files

ENCODINGS = ("UTF-8", "GB18030")


def _recoder(out_dir: str, chunk_bytes: int):
    open_fs, encodings = filesystem_of, ENCODINGS

    def decoded(fs, path: str, encoding: str) -> Iterator[str]:
        import codecs

        decoder = codecs.getincrementaldecoder(encoding)()
        with fs.open_input_stream(path) as source:
            while chunk := source.read(chunk_bytes):
                yield decoder.decode(chunk)
        yield decoder.decode(b"", final=True)

    def encoding_of(fs, path: str) -> str:
        for encoding in encodings:
            try:
                for _ in decoded(fs, path, encoding):
                    pass
                return encoding
            except UnicodeDecodeError:
                continue
        raise ValueError(f"{path} is valid in none of {', '.join(encodings)}")

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        import pyarrow as pa_

        out_fs, root = open_fs(out_dir)
        for batch in batches:
            chosen = []
            for path, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                fs, inside = open_fs(path)
                encoding = encoding_of(fs, inside)
                folder = f"{root}/encoding={encoding}"
                out_fs.create_dir(folder, recursive=True)
                part = f"{folder}/.{uuid.uuid4().hex}.part"  # hidden from readers until it is complete
                with out_fs.open_output_stream(part) as out:
                    for text in decoded(fs, inside, encoding):
                        out.write(text.encode())
                out_fs.move(part, f"{folder}/{name}")
                chosen.append(encoding)
            yield pa_.RecordBatch.from_arrays([batch.column(1), pa_.array(chosen, pa_.string())], ["file_name", "encoding"])

    return recode


def run_recoding(spark: SparkSession, landing_dir: str, out_dir: str, chunk_bytes: int = COPY_CHUNK_BYTES) -> DataFrame:
    """Write every data file of ``landing_dir`` as UTF-8 under its own name; ``file_name, encoding`` of each.

    The files land in ``out_dir/text/encoding=<what it was>/``, the returned table
    in ``out_dir/encodings``.  ``out_dir`` should be new, as files of earlier runs
    are not taken away.
    """
    files = list_data_files(spark, landing_dir).select("path", "file_name")
    recoded = files.mapInArrow(_recoder(f"{out_dir}/text", chunk_bytes), "file_name string, encoding string")
    recoded.write.mode("overwrite").parquet(f"{out_dir}/encodings")
    return spark.read.parquet(f"{out_dir}/encodings")


def _line_reader(chunk_bytes: int):
    open_fs = filesystem_of

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa_

        def rows(name: str, encoding: str, lines: list[bytes]) -> pa.RecordBatch:
            columns = [[name] * len(lines), [encoding] * len(lines), [line.decode() for line in lines]]
            return pa_.RecordBatch.from_arrays([pa_.array(c, pa_.string()) for c in columns], ["file_name", "encoding", "value"])

        for batch in batches:
            for path, name, encoding in zip(*(column.to_pylist() for column in batch.columns)):
                fs, inside = open_fs(path)
                begun: list[bytes] = []  # the pieces of a line that goes on in the next chunk
                with fs.open_input_stream(inside) as source:
                    while chunk := source.read(chunk_bytes):
                        first, *others = chunk.split(b"\n")
                        begun.append(first)
                        if others:
                            yield rows(name, encoding, [b"".join(begun), *others[:-1]])
                            begun = [others[-1]]
                if any(begun):
                    yield rows(name, encoding, [b"".join(begun)])

    return read


def read_recoded_lines(spark: SparkSession, out_dir: str, chunk_bytes: int = COPY_CHUNK_BYTES) -> DataFrame:
    """``file_name, encoding, value``: every line of the files that :func:`run_recoding` wrote, exactly as it stands.

    Lines end at line feeds only.  A byte-order mark stays, which Spark's own
    reader would take away.
    """
    files = list_data_files(spark, f"{out_dir}/text/*")
    encoding = F.regexp_extract("path", r"/encoding=([^/]+)/[^/]+$", 1)
    listed = files.select("path", "file_name", encoding.alias("encoding"))
    return listed.mapInArrow(_line_reader(chunk_bytes), "file_name string, encoding string, value string")


def recoded_lines(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Bring the files of ``landing_dir`` to UTF-8 under ``out_dir`` and read their lines."""
    run_recoding(spark, landing_dir, out_dir)
    return read_recoded_lines(spark, out_dir)
