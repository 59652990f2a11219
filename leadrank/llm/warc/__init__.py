"""Read and write web archives (WARC, ISO 28500) and assemble their records into captures."""

from leadrank.llm.warc.reader import read_warc
from leadrank.llm.warc.transactions import assemble_captures, resolve_revisits
from leadrank.llm.warc.writer import write_warc

__all__ = ["assemble_captures", "read_warc", "resolve_revisits", "write_warc"]
