from msgsift.cli import main

main()
