"""Operators that prepare text corpora for training language models.

The rest of the library does not import this package, and works without its dependencies.
"""

from tripdock.llm.embeddings import ProjectionIndex, near_duplicate_vectors
from tripdock.llm.licenses import scan_licenses
from tripdock.llm.minhash import MinHashIndex, drop_near_duplicates, near_duplicates
from tripdock.llm.passages import Chunker, remove_repeated_passages
from tripdock.llm.pieces import PieceTokenizer
from tripdock.llm.quality import fit_quality_model
from tripdock.llm.templates import Overlap, decontaminate, find_leaks
from tripdock.llm.tool_calls import link_tool_calls
from tripdock.llm.toxicity import fit_toxicity_model
from tripdock.llm.training import labelled_sample
from tripdock.llm.warc_reader import read_warc, resolve_revisits
from tripdock.llm.warc_writer import write_warc

__all__ = [
    "Chunker",
    "MinHashIndex",
    "Overlap",
    "PieceTokenizer",
    "ProjectionIndex",
    "decontaminate",
    "drop_near_duplicates",
    "find_leaks",
    "fit_quality_model",
    "fit_toxicity_model",
    "labelled_sample",
    "link_tool_calls",
    "near_duplicate_vectors",
    "near_duplicates",
    "read_warc",
    "remove_repeated_passages",
    "resolve_revisits",
    "scan_licenses",
    "write_warc",
]
