from incident_analytics.cli import main

main()
