"""Writers for text lines, tuple text and XML record files."""

from letterpress.sinks.text import read_lines, sink_lines, sink_tuple_text, tuple_lines
from letterpress.sinks.xml import sink_xml, xml_writable

__all__ = ["read_lines", "sink_lines", "sink_tuple_text", "sink_xml", "tuple_lines", "xml_writable"]
