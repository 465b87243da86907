"""Tables that are updated incrementally as events arrive.

These sinks keep state in their output tables instead of using a watermark. Feed files can land
out of arrival order, in which case a watermark would silently drop valid rows.
"""
