"""Read and write WARC archives (ISO 28500), uncompressed or with one gzip member per record.

Tasks open files through ``pyarrow.fs``, so archives may be local or on HDFS, S3, GCS or Azure.
"""

from panelcast.llm.warc.reading import read_archives, resolve_revisits
from panelcast.llm.warc.writing import write_archives

__all__ = ["read_archives", "resolve_revisits", "write_archives"]
