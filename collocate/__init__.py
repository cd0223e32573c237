"""Collocation scoring on Spark.

Finds strongly associated word pairs in a dated n-gram corpus: records are
parsed and cleaned, each n-gram's centre word is paired with its context
words, pair and word weights are summed per decade, and every pair is scored
by pointwise mutual information (PMI).  Reports rank the strongest pairs and
measure how well a PMI threshold separates labelled related pairs from
unrelated ones.

Everything is expressed as DataFrame operations so that Catalyst and adaptive
query execution plan the shuffles; see ``collocate.plans.pipeline`` for the
end-to-end jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
