"""tastemeter: restaurant review analytics on Spark.

Loads rated review text from files or tables, cleans and profiles it, normalises
and stems the text, trains and compares sentiment classifiers with Spark MLlib,
mines the words, aspects and complaints behind the ratings, and scores new
reviews in bulk.  Every operator is a function from DataFrame to DataFrame, so
Catalyst plans the whole chain and nothing large passes through the driver.
"""

__version__ = "0.1.0"
