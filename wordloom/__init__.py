"""wordloom: text analytics on Spark DataFrames.

Two families of jobs share one feature layer:

* a review rating classifier: raw review lines -> clean reviews -> Han word
  segmentation -> hashed TF-IDF -> multinomial Naive Bayes;
* latent semantic analysis of wiki XML dumps: page records -> current
  articles -> lemmatised terms -> TF-IDF document-term matrix -> truncated
  SVD -> concept summaries and relevance search.

Every operator takes and returns DataFrames; only bounded objects (a
dictionary, a vocabulary, the SVD's small factors) ever reach the driver.
"""

__all__ = ["session"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python tasks (Arrow
    batch operators) run on executors that do not have it installed."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
