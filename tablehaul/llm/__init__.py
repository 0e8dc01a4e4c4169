"""Text preprocessing for language model training: extraction, filtering, deduplication and mixing.

Operators take a DataFrame with ``doc_id`` and ``text``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

from tablehaul.llm.decontamination import (
    LeakRule,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tablehaul.llm.html_extraction import extract_main_text, infer_wrappers
from tablehaul.llm.language import Encoder, identify_languages, learn_languages
from tablehaul.llm.licenses import (
    find_licenses,
    known_licenses,
    read_licenses,
    scan_licenses,
)
from tablehaul.llm.mixing import Level, mix_sources
from tablehaul.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tablehaul.llm.quality import drop_poor_quality, learn_quality, score_quality
from tablehaul.llm.repeated_bytes import remove_repeated_bytes
from tablehaul.llm.repeated_passages import remove_repeated_passages
from tablehaul.llm.sketches import (
    Sketcher,
    compare_texts,
    containment,
    containment_in,
    merge_sketches,
    resemblance,
    with_fingerprints,
)

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Encoder",
    "LeakRule",
    "Level",
    "Similarity",
    "Sketcher",
    "compare_texts",
    "containment",
    "containment_in",
    "contamination_report",
    "drop_contaminated",
    "drop_near_duplicates",
    "drop_poor_quality",
    "extract_main_text",
    "find_leaks",
    "find_licenses",
    "identify_languages",
    "infer_wrappers",
    "known_licenses",
    "learn_languages",
    "learn_quality",
    "merge_sketches",
    "mix_sources",
    "near_duplicate_groups",
    "read_licenses",
    "remove_repeated_bytes",
    "remove_repeated_passages",
    "resemblance",
    "scan_licenses",
    "score_quality",
    "similar_pairs",
    "with_fingerprints",
]
