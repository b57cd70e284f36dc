"""ticketlake: incremental loading and reporting for service-request ("ticket") data on Spark.

The package keeps a keyed fact table of requests and an agency dimension current from paged
source fetches, and answers data-quality, backlog, time-to-close and demand questions over them.
Everything is expressed with the DataFrame API so that Catalyst plans it and the work spreads
over the cluster; Python runs only inside tasks where the DataFrame API has no operator.

Subpackages:
    functions   column expressions (date parsing, labels, rounding, percentages)
    sources     table readers, feed conforming, CSV page parsing, the paged remote source
    operators   reusable DataFrame -> DataFrame building blocks (dedup, upsert, joins, percentiles)
    plans       end-to-end jobs: reports, loads, dimension lookups, statistical tests
    streaming   Structured Streaming versions of the load and the running reports
"""

__version__ = "0.1.0"
