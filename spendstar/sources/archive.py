"""Statement archives: tables that store whole files as (``file_name``, ``content``) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendstar.sources import files


def unpack_archive(archive: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` verbatim as UTF-8 to ``file_name`` in ``output_dir``.

    Spark's writers generate their own file names, so tasks write through Arrow's file systems. Each
    file is written to a temporary path and renamed once complete, so a stream watching the directory
    never reads a partial file, and task failures and retries are safe.
    """
    uri = files.to_arrow_uri(archive.sparkSession, output_dir)
    temp_dir = files.ManagedPath(archive.sparkSession, output_dir, "_unfinished")
    temp_dir_name = temp_dir.name

    def write_files(batches):
        import uuid

        from pyarrow.fs import FileSystem

        file_system, base_path = FileSystem.from_uri(uri)
        temp_path = f"{base_path}/{temp_dir_name}/{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["content"], strict=True
            ):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"{name!r} is not a plain file name.")
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as output:
                    output.write(content.as_buffer())
                file_system.move(temp_path, f"{base_path}/{name}")
        yield from ()

    unpack_df = archive.select("file_name", "content").mapInArrow(
        write_files, "file_name string"
    )
    temp_dir.make_temporary()
    try:
        unpack_df.write.format("noop").mode("append").save()
    finally:
        temp_dir.remove()
