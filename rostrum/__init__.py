"""Build, publish and analyze versioned, multilingual corpora of government statements on Apache Spark."""

from rostrum.corpus import Corpus
from rostrum.functions.selectors import css, xpath
from rostrum.operators.catalog import Catalog
from rostrum.schema import SchemaMismatch
from rostrum.session import build_session
from rostrum.sources.countries import default_catalog
from rostrum.sources.filesystem import Folder
from rostrum.sources.mirror import FlatMirror
from rostrum.sources.release_store import ReleaseStore

__all__ = [
    "Catalog",
    "Corpus",
    "FlatMirror",
    "Folder",
    "ReleaseStore",
    "SchemaMismatch",
    "build_session",
    "css",
    "default_catalog",
    "xpath",
]
