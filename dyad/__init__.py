"""dyad: matching in large undirected graphs on Spark DataFrames.

The library finds maximal matchings with the randomized Israeli-Itai
proposal algorithm, enlarges them by flipping three-edge augmenting paths,
and verifies claimed matchings against their graph.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions; the
only driver-side logic is the round loop of the iterative algorithms, which
moves nothing but counts.
"""

__version__ = "0.1.0"
