"""DataFrame-in, DataFrame-out building blocks.

The package uses two common schemas, with ids of any orderable type:

* ratings: ``user_id, item_id, rating``, one row per user and item, without nulls;
* similarities: ``id, other_id, sim``, plus ``rank`` after filtering to the nearest neighbours.

Operators scan their ratings more than once, so pass a stored or staged table.
"""
