"""Reusable DataFrame operators.

* ``ranking``    -- ``first_per_group`` (map-side arg-min), ``top_k_per_group`` (group-limited
  ``row_number``), ``rank_columns`` / ``ranks_to_columns`` (ranks spread into column groups).
* ``joins``      -- ``join_small`` (broadcast behind a size-estimate check), ``collect_small``.
* ``partitions`` -- ``spread_if_narrow`` (spread single-split inputs before CPU-heavy work).
* ``spatial``    -- ``nearest_sites`` (exact k nearest on the sphere), ``pairs_within`` (radius
  search), both as equi-joins on a grid of Earth-centred cubes.
* ``graph``      -- ``cooccurrence_pagerank``, ``connected_components``.
* ``kmeans``     -- ``weighted_kmeans`` with a fixed start and number of rounds.
"""
