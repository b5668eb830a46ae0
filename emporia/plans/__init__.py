"""The shop warehouse jobs as DataFrame plans: dimensions, feeds, wide rows and reports."""
