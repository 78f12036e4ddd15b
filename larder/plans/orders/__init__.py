"""Order and line-item reports over the TPC-H style tables."""
