"""lotline: a data-quality and analytics flow for marketplace vehicle listings on Spark.

Raw listings are standardised, missing makes are repaired from a hand-kept
manufacturer dictionary, suspect values are classified and routed to human
review, reviewed rows are corrected and rechecked, rejections are quarantined,
and two published datasets come out: the listing fact (every admitted listing)
and the consumer inventory (the latest admitted listing of each vehicle).

Every step is a plain DataFrame function; nothing runs row by row in Python.
"""

