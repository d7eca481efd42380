"""DataFrame operators of the planning application, grouped by business area."""
