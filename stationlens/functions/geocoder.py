"""Parse stored responses from a geocoding web service."""

import sys
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _parse_country(xml: str | None) -> str | None:
    try:
        root = ElementTree.fromstring(xml or "")
    except ElementTree.ParseError:
        return None
    element = (
        root.find("{*}geoname[1]/{*}countryName")
        if root.tag.rpartition("}")[2] == "geonames"
        else None
    )
    return "" if element is None else "".join(element.itertext()).strip(" \t\r\n")


def extract_country_name(xml: Column) -> Column:
    """Extract the first result's country name. Returns an empty string if it is missing, or null for malformed XML.

    Spark's built-in XML functions are unsuitable: ``xpath_string`` fails the job on malformed XML, and ``from_xml``
    ignores the root element's name.
    """

    @arrow_udf("string")
    def parse_countries(responses: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_country(response) for response in responses.to_pylist()],
            pa.string(),
        )

    return parse_countries(xml)
