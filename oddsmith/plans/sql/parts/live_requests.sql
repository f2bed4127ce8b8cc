SELECT DISTINCT * FROM live_apps
