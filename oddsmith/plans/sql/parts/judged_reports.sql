SELECT bureau, p_bad, is_bad FROM bureau_reports JOIN $labelled_applications USING (app_id) WHERE NOT isnan(p_bad)
