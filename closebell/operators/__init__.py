"""DataFrame transformations that process all stocks at once.

Two arguments are common. ``bars`` has one row per ``stock_id`` and ``trade_date`` with that day's prices and
volume, so each stock's rows are bounded by the calendar and fit safely in one task. ``stocks`` is the stock
dimension table. It grows with the market, so it is joined late and Spark picks the join strategy from its size.
"""
