"""The external feed: XML files from review sites, with one ``<review>`` per record."""

from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession

from feedloom.functions.text import null_to_empty, strip
from feedloom.sources.documents import PARSE_ERROR, SkipFileError, parse_documents
from feedloom.sources.files import Files, as_file_table, drop_placeholder_rows

EXTERNAL_FIELDS = ("customer_id", "rating", "comments")

_PARSER_CHUNK_BYTES = 64 * 1024


def _prune_completed_elements(element: ElementTree.Element, depth: int) -> None:
    """Remove all but the last child, which may still be open, down to ``depth`` levels below ``element``."""
    while depth and len(element):
        del element[:-1]
        element, depth = element[0], depth - 1


def _iter_root_children(content: memoryview) -> Iterator[ElementTree.Element]:
    """Yield the root's direct children, detaching each once complete. Only review elements are kept intact."""
    parser = ElementTree.XMLPullParser(["start"])
    root = None
    offset = 0
    chunk_size = _PARSER_CHUNK_BYTES
    while True:
        chunk = content[offset : offset + chunk_size]
        if chunk:
            parser.feed(chunk)
        else:
            parser.close()
        started_elements = [element for _, element in parser.read_events()]
        if root is None and started_elements:
            root = started_elements[0]
        if not chunk:
            yield from root
            return
        if started_elements:
            yield from root[:-1]
            del root[:-1]
            if len(root) and root[0].tag != "review":
                _prune_completed_elements(root[0], len(started_elements))
        # The parser rescans an incomplete token on every chunk, so double the chunk size until an element starts.
        offset = offset + chunk_size
        chunk_size = _PARSER_CHUNK_BYTES if started_elements else 2 * chunk_size


def _parse_reviews(content: memoryview) -> Iterator[tuple]:
    try:
        for child in _iter_root_children(content):
            if child.tag == "review":
                yield tuple(map(child.findtext, EXTERNAL_FIELDS))
    except (ElementTree.ParseError, LookupError, ValueError) as error:
        # LookupError and ValueError come from an unknown or unsupported encoding in the XML declaration.
        raise SkipFileError(PARSE_ERROR, str(error)) from error


def parse_external_files(files: DataFrame) -> DataFrame:
    """Return one row per review directly under the root, or a placeholder row for a file with no reviews."""
    records = parse_documents(files, _parse_reviews, EXTERNAL_FIELDS)
    return records.withColumns(
        {name: null_to_empty(strip(name)) for name in EXTERNAL_FIELDS}
    )


def read_external_xml(spark: SparkSession, files: Files) -> DataFrame:
    """Read numbered review records. Each field is the first matching child's stripped text, or empty if missing."""
    parsed = parse_external_files(as_file_table(spark, files))
    return drop_placeholder_rows(parsed).select(
        "file_id", "record_number", *EXTERNAL_FIELDS
    )
