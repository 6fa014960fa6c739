from linewise.cli import main

main()
