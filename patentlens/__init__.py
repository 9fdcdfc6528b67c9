"""patentlens: patent portfolio, classification and text analytics on Spark.

Every analysis is a plain function from DataFrames to one lazy DataFrame,
written with built-in Spark SQL expressions so that Catalyst can push
filters into the scans, prune columns and pick join strategies.  The
package is organised as:

* ``sources``    -- readers and writers (CSV exports, keyword lists, JSON).
* ``functions``  -- column expressions (grant years, tokens, keyword tests).
* ``operators``  -- reusable DataFrame building blocks (joins, top-k, matching).
* ``plans``      -- the analyses themselves (portfolio, classification, text).
* ``streaming``  -- incremental versions of the counting analyses.
* ``jobs``       -- file-to-file jobs with a command-line entry point.
* ``reports``    -- one function per named report, taking a table folder.
"""

__version__ = "0.1.0"
