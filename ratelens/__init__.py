"""Use Spark to measure how much of an approval rate the available data can explain."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
