"""DataFrame-to-DataFrame transformations.

Conventions shared by all modules:

* ``members`` may repeat a link within a country as long as the rows are exact duplicates; it counts once there.
  See ``accounts`` for links that appear in several countries.
* ``activity`` has no primary key: identical rows are separate solves.
* ``by`` names the grouping columns that split the data into communities, by default the country.
* The data may be heavily skewed towards one account, name or country. Rows are therefore aggregated before
  they are joined, and window partitions are always bounded in size by the calendar or a value range.
"""
