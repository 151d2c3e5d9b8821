"""Planning jobs grouped by business area (demand, balancing, procurement, ...)."""
