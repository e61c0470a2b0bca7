"""Business reports over a ``Star``. Shares and rates are computed at query time, never stored."""
